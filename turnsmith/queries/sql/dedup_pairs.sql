SELECT context, response, dialogue_id, line_no, split, time_gap_seconds,
       count(*) OVER (PARTITION BY context, response) AS n_copies
FROM pair_splits
QUALIFY row_number() OVER (PARTITION BY context, response ORDER BY dialogue_id, line_no) = 1
