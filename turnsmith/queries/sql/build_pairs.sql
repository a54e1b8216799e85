SELECT dialogue_id, line_no,
       lag(message) OVER w AS context, message AS response,
       lag(speaker) OVER w AS context_speaker, speaker AS response_speaker,
       lag(ts) OVER w AS context_ts_epoch, ts AS response_ts_epoch
FROM ({{filled_messages}})
WINDOW w AS (PARTITION BY dialogue_id ORDER BY place)
QUALIFY place > 1
