SELECT dialogue_id, line_no, speaker,
       CASE WHEN trim(addressee, ' ') <> '' THEN addressee
            ELSE coalesce(lag(speaker) OVER (PARTITION BY dialogue_id ORDER BY place), 'unknown')
       END AS addressee
FROM ({{filled_messages}})
