WITH messages AS (
    SELECT *, coalesce(lower(array_to_string(
               [regexp_split_to_array(piece, {{any_marker}})[1]
                FOR piece IN string_split(full_text, {{user_header}})[2:]
                          || string_split(full_text, {{assistant_header}})[2:]],
               chr(10))), '') AS bodies
    FROM chat_examples
    WHERE full_text IS NOT NULL
),
found AS (
    SELECT *, [t FOR t IN {{technical_terms}} || {{resolution_phrases}} || {{filler_words}}
               IF CASE WHEN contains(bodies, t)
                       THEN regexp_matches(bodies, '(^|[^a-z0-9_])' || t || '($|[^a-z0-9_])') END] AS terms
    FROM messages
),
hits AS (
    SELECT *, len(list_intersect(terms, {{technical_terms}}))::INTEGER AS tech_hits,
           len(list_intersect(terms, {{resolution_phrases}})) AS resolution_hits,
           len(list_intersect(terms, {{filler_words}})) AS filler_hits
    FROM found
)
SELECT example_id, tech_hits, tech_score, resolution_score, user_turns AS num_turns,
       turn_score, substance_score, penalty, composite_score
FROM ({{scores_of_hits}})
