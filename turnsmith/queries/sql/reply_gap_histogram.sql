WITH readings (measure, bins, per_value, units) AS (
    SELECT 'minutes', 80, 60, time_gap_seconds FROM pair_splits WHERE split = 'train'
)
SELECT bin, lo, hi, n FROM ({{equal_width_bins}})
