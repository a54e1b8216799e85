SELECT split, max_tokens, count(*) AS n_chats, count(*) FILTER (tokens <= max_tokens) AS n_fitting,
       100 * n_fitting / n_chats AS fit_pct
FROM (
    SELECT split, tokens, unnest([1024, 2048]) AS max_tokens
    FROM ({{scored_examples}})
    WHERE composite_score >= 40
)
GROUP BY split, max_tokens
