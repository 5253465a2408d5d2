-- uses: build_post_table, line_records
WITH notices AS (
    SELECT record ->> '$.delete.status.id_str' AS post_id FROM line_records WHERE kind = 'message'
)
SELECT post_id, user_id, group_id, post_date FROM build_post_table ANTI JOIN notices USING (post_id)
