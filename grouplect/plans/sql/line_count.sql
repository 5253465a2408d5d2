SELECT count(*) AS n_lines FROM raw_lines
