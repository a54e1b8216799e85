SELECT example_id, full_text, reference_answer, n_words
FROM ({{usable_examples}}) JOIN chat_examples USING (example_id)
WHERE n_words >= 5 AND NOT ends_with(reference_answer, '?') AND NOT contains(lower(reference_answer), 'http')
