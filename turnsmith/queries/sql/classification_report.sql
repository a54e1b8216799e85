WITH classes AS (
    SELECT model_name, class,
           count(*) FILTER (prediction_label = class AND reference_label = class) AS correct,
           count(*) FILTER (reference_label = class) AS support,
           coalesce(correct / nullif(count(*) FILTER (prediction_label = class), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({{keyword_relevance}}))
    GROUP BY model_name, class
)
SELECT model_name, if(class = 1, 'relevant', 'not_relevant') AS entry,
       p AS precision, r AS recall, f AS f1, support
FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
