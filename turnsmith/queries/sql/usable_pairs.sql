SELECT dialogue_id, line_no, context, response, text, combined_length, time_gap_seconds
FROM ({{measured_pairs}})
WHERE time_gap_seconds BETWEEN 0 AND 600 AND combined_length <= 7500
