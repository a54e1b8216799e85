SELECT model_name, example_id, answer_id, reference_answer, coalesce(prediction, '') AS prediction
FROM model_answers JOIN ({{usable_examples}}) USING (example_id)
QUALIFY row_number() OVER (PARTITION BY model_name, example_id ORDER BY answered_at DESC, answer_id DESC) = 1
