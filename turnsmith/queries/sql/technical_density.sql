SELECT example_id, terms, len(terms)::INTEGER AS tech_hits, least(8 * len(terms), 40)::DOUBLE AS tech_score
FROM (
    SELECT example_id, list_sort([t FOR t IN {{technical_terms}} IF contains(lower(full_text), t)]) AS terms
    FROM chat_examples
    WHERE full_text IS NOT NULL
)
