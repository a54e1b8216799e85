SELECT run_id, max(checkpoint_step) AS checkpoint_step, arg_max(history, checkpoint_step) AS history
FROM (
    SELECT *, CASE WHEN json_valid(state_json) THEN json_extract(state_json, '$.log_history') END AS history
    FROM trainer_states
)
WHERE json_type(history) = 'ARRAY'
GROUP BY run_id
