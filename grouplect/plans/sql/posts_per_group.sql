-- uses: assign_groups
SELECT group_id, count(*) AS n_posts FROM assign_groups GROUP BY group_id ORDER BY group_id
