SELECT split, count(*) AS n_pairs, 100 * count(*) / (SELECT count(*) FROM pair_splits) AS pct
FROM pair_splits
GROUP BY split
