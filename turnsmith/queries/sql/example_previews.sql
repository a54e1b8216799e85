SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY example_id))::INTEGER AS pos,
       example_id, context[:250] AS context, answered.reference_answer[:250] AS reference_answer,
       prediction[:250] AS prediction
FROM ({{attach_predictions}}) AS answered JOIN ({{usable_examples}}) USING (example_id)
QUALIFY pos <= 3
