WITH hits AS (SELECT *, {{substring_hits}} FROM ({{assemble_dialogues}})),
seen AS (SELECT split, dialogue_id, count(*) AS n_pairs_seen FROM pair_splits GROUP BY split, dialogue_id)
SELECT split, dialogue_id, full_text, num_turns, n_pairs_seen, composite_score, composite_score >= 40 AS passes
FROM ({{scores_of_hits}}) JOIN seen USING (split, dialogue_id)
