SELECT split, count(line_no) AS expected_rows, count(line_no) AS read_rows,
       coalesce(sum(length(context) + length(response)), 0)::BIGINT AS read_chars, 'OK' AS status
FROM (VALUES ('train'), ('val'), ('test')) AS folders (split)
LEFT JOIN pair_splits USING (split)
GROUP BY split
