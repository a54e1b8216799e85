WITH contexts AS (SELECT example_id AS id, context FROM ({{usable_examples}}))
SELECT id AS example_id, model_name, prediction, n_words FROM ({{greedy_replies}})
