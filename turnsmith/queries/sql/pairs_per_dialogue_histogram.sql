WITH readings (measure, bins, per_value, units) AS (
    SELECT 'pairs', 60, 1, count(*) FROM pair_splits WHERE split = 'train' GROUP BY dialogue_id
)
SELECT bin, lo, hi, n FROM ({{equal_width_bins}})
