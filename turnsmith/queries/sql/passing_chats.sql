WITH hits AS (SELECT *, {{substring_hits}} FROM ({{assemble_dialogues}}))
SELECT split, dialogue_id, full_text, num_turns, tech_hits, composite_score
FROM ({{scores_of_hits}})
WHERE composite_score >= 40
