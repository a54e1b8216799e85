SELECT count(*) AS n_rows,
       (SELECT count(*) FROM ({{clean_messages}}) WHERE coalesce(trim(speaker, ' '), '') = '')
           AS n_blank_before,
       count(*) FILTER (trim(speaker, ' ') = '') AS n_blank_after,
       count(*) FILTER (speaker = 'unknown') AS n_unknown
FROM ({{filled_messages}})
