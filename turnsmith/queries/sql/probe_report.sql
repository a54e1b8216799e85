WITH contexts AS (SELECT probe_id AS id, question AS context FROM probe_questions)
SELECT probe_id, model_name, question, expected,
       question || {{assistant_header}} || repeat(chr(10), 2) AS prompt, prediction
FROM ({{greedy_replies}}) JOIN probe_questions ON probe_id = id
