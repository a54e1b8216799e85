SELECT split, count(*) AS n_pairs, avg(tokens) AS mean_tokens,
       quantile_cont(tokens, 0.5) AS median_tokens, quantile_cont(tokens, 0.95) AS p95_tokens
FROM (SELECT split, (length(context) + length(response)) / 4 AS tokens FROM pair_splits)
GROUP BY split
