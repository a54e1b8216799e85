SELECT example_id, context || {{assistant_header}} || repeat(chr(10), 2) AS prompt, reference_answer
FROM ({{usable_examples}})
