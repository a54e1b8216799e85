SELECT context, response, dialogue_id, line_no, text, combined_length, time_gap_seconds
FROM ({{first_pairs}})
