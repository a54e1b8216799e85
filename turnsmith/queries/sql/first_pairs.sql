-- The first usable pair of each distinct context and response, with all its columns.
SELECT *
FROM ({{measured_pairs}})
WHERE time_gap_seconds BETWEEN 0 AND 600 AND combined_length <= 7500
QUALIFY row_number() OVER (
    PARTITION BY context, response ORDER BY dialogue_id, line_no, time_gap_seconds
) = 1
