WITH readings (measure, bins, per_value, units) AS (
    SELECT 'tokens', 80, 4, length(context) + length(response) FROM pair_splits WHERE split = 'train'
)
SELECT bin, lo, hi, n FROM ({{equal_width_bins}})
