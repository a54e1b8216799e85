-- Scores the table hits, which has full_text, tech_hits, resolution_hits and filler_hits.
WITH counted AS (
    SELECT *, length(full_text) // 4 AS tokens,
           (len(string_split(full_text, {{user_header}})) - 1)::INTEGER AS user_turns,
           [len(regexp_extract_all(string_split(reply, {{eot}})[1], {{word}}))
            FOR reply IN string_split(full_text, {{assistant_header}})[2:]] AS reply_words
    FROM hits
),
parts AS (
    SELECT *, least(8 * tech_hits, 40)::DOUBLE AS tech_score,
           least(10 * resolution_hits, 20)::DOUBLE AS resolution_score,
           CASE WHEN user_turns BETWEEN 3 AND 8 THEN 15 WHEN user_turns > 8 THEN 10 ELSE 5 END AS turn_score,
           least(2 * filler_hits, 10)::INTEGER AS penalty,
           CASE WHEN len(reply_words) = 0 THEN 0
                ELSE least(round_even(75 * list_sum(reply_words)::DOUBLE / len(reply_words), 0), 1500)
           END AS substance_hundredths
    FROM counted
)
SELECT *, substance_hundredths / 100 AS substance_score,
       greatest(100 * (tech_score + resolution_score + turn_score - penalty) + substance_hundredths, 0) / 100
           AS composite_score
FROM parts
