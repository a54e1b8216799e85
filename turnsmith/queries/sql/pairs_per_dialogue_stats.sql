SELECT split, count(*) AS n_dialogues, avg(n) AS mean_pairs,
       quantile_cont(n, 0.5) AS median_pairs, max(n) AS max_pairs
FROM (SELECT split, count(*) AS n FROM pair_splits GROUP BY split, dialogue_id)
GROUP BY split
