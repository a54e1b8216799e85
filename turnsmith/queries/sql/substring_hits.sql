-- Three columns on the column full_text.
len([t FOR t IN {{technical_terms}} IF contains(lower(full_text), t)])::INTEGER AS tech_hits,
len([t FOR t IN {{resolution_phrases}} IF contains(lower(full_text), t)]) AS resolution_hits,
len([t FOR t IN {{filler_words}} IF contains(lower(full_text), t)]) AS filler_hits
