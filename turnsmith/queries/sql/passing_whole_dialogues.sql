WITH ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY dialogue_id ORDER BY response_ts_epoch DESC, line_no DESC, context = response DESC
           ) AS from_end
    FROM ({{first_pairs}})
),
chats AS (
    SELECT dialogue_id, {{chat_text}} AS full_text, count(*)::INTEGER AS num_turns
    FROM ranked
    GROUP BY dialogue_id
    HAVING num_turns BETWEEN 2 AND 15
),
hits AS (SELECT *, {{substring_hits}} FROM chats)
SELECT dialogue_id, full_text, num_turns, composite_score
FROM ({{scores_of_hits}})
WHERE composite_score >= 40
