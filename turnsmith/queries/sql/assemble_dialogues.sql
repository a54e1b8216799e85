SELECT split, dialogue_id, {{chat_text}} AS full_text, count(*)::INTEGER AS num_turns
FROM ({{pairs_by_gap}})
WHERE from_end <= 5
GROUP BY split, dialogue_id
HAVING num_turns BETWEEN 2 AND 15
