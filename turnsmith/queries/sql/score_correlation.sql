SELECT split, count(*) AS n_chats,
       CASE WHEN count(DISTINCT tech_hits) > 1 AND count(DISTINCT composite_score) > 1
            THEN corr(tech_hits, composite_score) END AS pearson_r
FROM ({{scored_examples}})
GROUP BY split
