SELECT *, count(*) OVER (PARTITION BY split, dialogue_id) AS n_pairs,
       row_number() OVER (PARTITION BY split, dialogue_id ORDER BY time_gap_seconds DESC, line_no DESC)
           AS from_end
FROM pair_splits
