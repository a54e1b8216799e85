WITH hits AS (SELECT *, {{substring_hits}} FROM ({{assemble_dialogues}})),
counts AS (
    SELECT split, count(*) AS n_before, count(*) FILTER (composite_score >= 40) AS n_after
    FROM ({{scores_of_hits}})
    GROUP BY split
)
SELECT *, 100 * n_after / n_before AS kept_pct, 100 * n_after / nullif(sum(n_after) OVER (), 0) AS share_pct
FROM counts
