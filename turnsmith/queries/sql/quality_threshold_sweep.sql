SELECT split, threshold, count(*) FILTER (composite_score >= threshold) AS n_kept,
       100 * n_kept / count(*) AS kept_pct,
       coalesce(sum(tokens) FILTER (composite_score >= threshold), 0)::BIGINT AS kept_tokens
FROM (
    SELECT split, composite_score, tokens, unnest(range(0, 101, 5))::INTEGER AS threshold
    FROM ({{scored_examples}})
)
GROUP BY split, threshold
