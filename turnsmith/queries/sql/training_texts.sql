SELECT example_id, split, full_text AS text, composite_score
FROM ({{scored_examples}})
WHERE composite_score >= 40
