SELECT *
FROM utterances
WHERE trim(message, ' ') <> ''
  AND NOT starts_with(message, '-!-')
  AND NOT {{is_stop_word}}
