WITH sorted AS (
    SELECT split, count(*) AS n, list(tokens ORDER BY tokens) AS v
    FROM ({{scored_examples}})
    WHERE composite_score >= 40
    GROUP BY split
),
quantiles AS (
    SELECT *, [(v[h // 100 + 1] * (100 - h % 100) + v[least(h // 100 + 2, n)] * (h % 100)) // 100
               FOR h IN [50 * (n - 1), 95 * (n - 1), 99 * (n - 1)]] AS q
    FROM sorted
)
SELECT split, n AS n_chats, v[1] AS min_tokens, q[1] AS median_tokens,
       (list_sum(v) // n)::BIGINT AS mean_tokens, q[2] AS p95_tokens, q[3] AS p99_tokens, v[n] AS max_tokens
FROM quantiles
