-- The cleaned messages with their place in the dialogue and their filled speaker.
WITH timed AS (SELECT *, {{epoch_seconds}} AS ts FROM ({{clean_messages}})),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY dialogue_id ORDER BY ts NULLS FIRST, line_no) AS place
    FROM timed
)
SELECT dialogue_id, line_no, place, ts, addressee, message,
       CASE WHEN trim(speaker, ' ') <> '' THEN speaker
            ELSE coalesce(nullif(lead(speaker) OVER w, ''), nullif(lag(speaker) OVER w, ''), 'unknown')
       END AS speaker
FROM placed
WINDOW w AS (PARTITION BY dialogue_id ORDER BY place)
