SELECT coalesce(if({{epoch_seconds}} IS NULL, NULL, timestamp_text[:10]), 'unknown') AS log_day,
       count(*) AS n_rows,
       count(*) FILTER (coalesce(trim(message, ' '), '') = '') AS n_blank,
       count(*) FILTER (starts_with(message, '-!-')) AS n_notice,
       count(*) FILTER ({{is_stop_word}}) AS n_filler,
       n_rows - n_blank - n_notice - n_filler AS n_kept
FROM utterances
GROUP BY log_day
