SELECT context, response, dialogue_id, line_no, context_speaker, response_speaker, time_gap_seconds
FROM ({{measured_pairs}})
WHERE context_speaker <> response_speaker
  AND time_gap_seconds BETWEEN 0 AND 600 AND combined_length <= 7500
QUALIFY row_number() OVER (
    PARTITION BY context, response
    ORDER BY dialogue_id, line_no, time_gap_seconds, context_speaker, response_speaker
) = 1
