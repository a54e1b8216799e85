-- Bins the table readings (measure, bins, per_value, units), whose values are units / per_value.
WITH ranges AS (
    SELECT measure, bins, per_value,
           2 * min(units) - if(min(units) = max(units), per_value, 0) AS low,
           2 * max(units) + if(min(units) = max(units), per_value, 0) AS high
    FROM readings
    GROUP BY measure, bins, per_value
),
edges AS (
    SELECT *, low * bins + (high - low) * bin AS lower_edge, lower_edge + high - low AS upper_edge
    FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM ranges)
)
SELECT measure, bin, lower_edge / (2 * bins * per_value) AS lo, upper_edge / (2 * bins * per_value) AS hi,
       (SELECT count(*) FROM readings AS r
        WHERE r.measure = e.measure AND 2 * r.units * r.bins >= lower_edge
          AND (2 * r.units * r.bins < upper_edge OR bin = r.bins - 1)) AS n
FROM edges AS e
