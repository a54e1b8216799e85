WITH non_blank AS (SELECT * FROM utterances WHERE trim(message, ' ') <> ''),
paired AS ({{measured_pairs}}),
in_time AS (SELECT * FROM paired WHERE time_gap_seconds BETWEEN 0 AND 600),
usable AS (SELECT * FROM in_time WHERE combined_length <= 7500),
stages (step, stage, n_rows) AS (
              SELECT 1, 'raw', count(*) FROM utterances
    UNION ALL SELECT 2, 'non_blank', count(*) FROM non_blank
    UNION ALL SELECT 3, 'non_notice', count(*) FROM non_blank WHERE NOT starts_with(message, '-!-')
    UNION ALL SELECT 4, 'non_filler', count(*) FROM ({{clean_messages}})
    UNION ALL SELECT 5, 'paired', count(*) FROM paired
    UNION ALL SELECT 6, 'within_gap', count(*) FROM in_time
    UNION ALL SELECT 7, 'within_length', count(*) FROM usable
    UNION ALL SELECT 8, 'unique', count(DISTINCT (context, response)) FROM usable
)
SELECT step, stage, n_rows,
       coalesce(lag(n_rows) OVER (ORDER BY step) - n_rows, 0) AS n_removed,
       100 * n_rows / nullif(first(n_rows) OVER (ORDER BY step), 0) AS pct_of_raw
FROM stages
