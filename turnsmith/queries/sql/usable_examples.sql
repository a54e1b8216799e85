SELECT *, len(regexp_extract_all(reference_answer, {{word}}))::INTEGER AS n_words
FROM ({{split_last_reply}})
WHERE split = 'test' AND n_words >= 3
