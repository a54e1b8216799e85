WITH readings (measure, bins, per_value, units) AS (
    SELECT 'tokens', 40, 1, tokens
    FROM ({{scored_examples}})
    WHERE split = 'train' AND composite_score >= 40
)
SELECT bin, lo, hi, n FROM ({{equal_width_bins}})
