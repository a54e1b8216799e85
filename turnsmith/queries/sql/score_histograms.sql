WITH train AS (SELECT * FROM ({{scored_examples}}) WHERE split = 'train'),
readings (measure, bins, per_value, units) AS (
              SELECT 'composite_score', 40, 100, round(composite_score * 100)::BIGINT FROM train
    UNION ALL SELECT 'tech_hits', 30, 1, tech_hits FROM train
    UNION ALL SELECT 'num_turns', 20, 1, user_turns FROM train
)
SELECT * FROM ({{equal_width_bins}})
