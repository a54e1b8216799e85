-- An aggregate over pairs, which are numbered from the last one in the column from_end.
{{bos}} || {{system_header}} || repeat(chr(10), 2)
|| 'You give Linux support. Answer with correct commands.' || {{eot}}
|| string_agg(
    {{user_header}} || repeat(chr(10), 2)
    || regexp_replace(replace(replace(context, '__eou__', ' '), '__eot__', ' | '), {{outer_white_space}}, '', 'g')
    || {{eot}} || {{assistant_header}} || repeat(chr(10), 2)
    || regexp_replace(replace(replace(response, '__eou__', ' '), '__eot__', ' '), {{outer_white_space}}, '', 'g')
    || {{eot}},
    '' ORDER BY from_end DESC
)
