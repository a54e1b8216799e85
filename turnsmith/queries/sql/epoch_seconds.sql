-- An expression on the column timestamp_text.
CASE WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
      AND NOT starts_with(timestamp_text, '0000')
     THEN epoch(try_strptime(timestamp_text[:19], '%Y-%m-%dT%H:%M:%S'))::BIGINT END
