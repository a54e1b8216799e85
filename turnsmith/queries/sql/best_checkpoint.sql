SELECT run_id, count(*) AS n_evals, first(step ORDER BY eval_loss, pos) AS best_step,
       min(eval_loss) AS best_loss, first(eval_loss ORDER BY pos) FILTER (step = 800) AS selected_loss
FROM ({{read_training_log}})
WHERE eval_loss IS NOT NULL
GROUP BY run_id
