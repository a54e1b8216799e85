-- An expression on the column message. Unicode lower-cases U+0130 to an i with a combining dot,
-- which is no stop word; DuckDB would drop the dot.
list_contains({{stop_words}}, lower(replace(trim(message, ' '), chr(304), 'i' || chr(775))))
