WITH log AS ({{read_training_log}}),
landmarks AS (
    SELECT run_id, first(pos ORDER BY eval_loss, pos) AS best, min(pos) FILTER (step = 800) AS selected
    FROM log
    WHERE eval_loss IS NOT NULL
    GROUP BY run_id
)
SELECT run_id, pos, if(eval_loss IS NULL, 'training', 'validation') AS series, step,
       coalesce(eval_loss, loss) AS loss,
       pos IS NOT DISTINCT FROM best AS is_best, pos IS NOT DISTINCT FROM selected AS is_selected
FROM log LEFT JOIN landmarks USING (run_id)
WHERE coalesce(eval_loss, loss) IS NOT NULL
