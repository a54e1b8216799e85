WITH bare AS (
    SELECT example_id,
           replace(replace(replace(regexp_replace(context, {{any_marker}}, ' ', 'g'),
                   'system', ' '), 'user', ' '), 'assistant', ' ') AS text
    FROM ({{split_last_reply}})
)
SELECT example_id,
       CASE WHEN text IS NOT NULL
            THEN coalesce(array_to_string(regexp_extract_all(text, {{word}}), ' '), '') END AS display
FROM bare
