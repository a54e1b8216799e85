SELECT example_id, split,
       regexp_replace(
           CASE WHEN len(pieces) = 1 THEN '' ELSE array_to_string(pieces[:-2], {{assistant_header}}) END,
           {{outer_white_space}}, '', 'g') AS context,
       regexp_replace(string_split(pieces[-1], {{eot}})[1], {{outer_white_space}}, '', 'g')
           AS reference_answer
FROM (SELECT *, string_split(full_text, {{assistant_header}}) AS pieces FROM chat_examples)
