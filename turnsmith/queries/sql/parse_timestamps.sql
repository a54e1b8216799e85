SELECT dialogue_id, line_no, timestamp_text, {{epoch_seconds}} AS timestamp_epoch
FROM utterances
