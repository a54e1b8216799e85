SELECT model_name, example_id,
       list_bool_or([contains(lower(prediction), k) FOR k IN {{relevance_keywords}}])::INTEGER
           AS prediction_label,
       list_bool_or([contains(lower(reference_answer), k) FOR k IN {{relevance_keywords}}])::INTEGER
           AS reference_label
FROM ({{attach_predictions}})
