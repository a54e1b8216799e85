WITH events AS (
    SELECT run_id, checkpoint_step, unnest(json_extract(history, '$[*]')) AS event,
           unnest(range(json_array_length(history)::BIGINT))::INTEGER AS pos
    FROM ({{latest_histories}})
),
numbers AS (
    SELECT *, [CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN field::DOUBLE END
               FOR field IN json_extract(event, ['$.step', '$.loss', '$.eval_loss'])] AS fields
    FROM events
)
SELECT run_id, pos, checkpoint_step, fields[1]::BIGINT AS step, fields[2] AS loss, fields[3] AS eval_loss
FROM numbers
