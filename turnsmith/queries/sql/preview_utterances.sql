SELECT (row_number() OVER (ORDER BY u.dialogue_id, line_no))::INTEGER AS pos,
       u.dialogue_id[:80] AS dialogue_id, line_no, timestamp_text[:80] AS timestamp_text,
       speaker[:80] AS speaker, addressee[:80] AS addressee, message[:80] AS message
FROM utterances AS u
QUALIFY pos <= 10
