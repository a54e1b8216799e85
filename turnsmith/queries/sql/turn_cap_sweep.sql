WITH caps (max_turns) AS (VALUES (3), (5), (8), (15), (20)),
chats AS (
    SELECT max_turns, n_pairs, {{chat_text}} AS full_text, count(*) AS turns
    FROM ({{pairs_by_gap}}) JOIN caps ON from_end <= max_turns
    WHERE split = 'train'
    GROUP BY max_turns, dialogue_id, n_pairs
    HAVING turns BETWEEN 2 AND 15
),
hits AS (SELECT *, {{substring_hits}} FROM chats)
SELECT max_turns, count(turns) AS n_dialogues, coalesce(sum(turns), 0)::BIGINT AS n_turns,
       count(*) FILTER (n_pairs > turns) AS n_truncated,
       count(*) FILTER (composite_score >= 40) AS n_passing,
       count(*) FILTER (composite_score >= 40 AND tokens <= 2048) AS n_fitting
FROM caps LEFT JOIN ({{scores_of_hits}}) USING (max_turns)
GROUP BY max_turns
