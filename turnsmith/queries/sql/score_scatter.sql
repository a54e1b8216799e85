SELECT tech_hits, composite_score, count(*) AS n
FROM ({{scored_examples}})
WHERE split = 'train'
GROUP BY tech_hits, composite_score
