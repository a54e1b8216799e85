WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY split, dialogue_id) AS n_pairs,
           row_number() OVER (PARTITION BY split, dialogue_id ORDER BY response_ts_epoch DESC, line_no DESC)
               AS from_end
    FROM pair_splits
)
SELECT split, dialogue_id, {{chat_text}} AS full_text, count(*)::INTEGER AS num_turns,
       n_pairs - count(*) AS n_dropped, list(line_no ORDER BY from_end DESC) AS line_nos
FROM ranked
WHERE from_end <= 5
GROUP BY split, dialogue_id, n_pairs
HAVING num_turns BETWEEN 2 AND 15
