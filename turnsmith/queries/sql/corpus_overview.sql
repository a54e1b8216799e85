SELECT count(*) AS n_rows,
       count(*) FILTER (timestamp_epoch IS NULL) AS n_bad_timestamps,
       100 * n_bad_timestamps / nullif(n_rows, 0) AS bad_timestamp_pct,
       count(DISTINCT dialogue_id) AS n_dialogues
FROM ({{parse_timestamps}})
