-- Every model's likeliest reply to each row of the table contexts (id, context).
WITH RECURSIVE likeliest AS (
    SELECT model_name, word, first(next_word ORDER BY logit DESC, next_word) AS next_word
    FROM reply_models
    GROUP BY model_name, word
),
walk AS (
    SELECT model_name, word AS start, word, '' AS reply, 0 AS n_words FROM likeliest
    UNION ALL
    SELECT model_name, start, next_word, reply || ' ' || next_word, n_words + 1
    FROM walk JOIN likeliest USING (model_name, word)
    WHERE n_words < 150 AND next_word <> {{eot}}
),
replies AS (
    SELECT model_name, start, arg_max(reply, n_words)[2:] AS reply, max(n_words) AS n_words
    FROM walk
    GROUP BY model_name, start
),
context_words AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (
        SELECT id, [''] || regexp_extract_all(regexp_replace(context, {{any_marker}}, ' ', 'g'), {{word}}) AS words
        FROM contexts
    )
),
starts AS (
    SELECT id, model_name, arg_max(word, place) AS start
    FROM context_words JOIN likeliest USING (word)
    GROUP BY id, model_name
)
SELECT id, model_name, coalesce(reply, '') AS prediction, coalesce(n_words, 0) AS n_words
FROM (SELECT id, unnest((SELECT list(DISTINCT model_name) FROM reply_models)) AS model_name FROM contexts)
LEFT JOIN starts USING (id, model_name)
LEFT JOIN replies USING (model_name, start)
