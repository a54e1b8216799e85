WITH hits AS (SELECT *, {{substring_hits}} FROM chat_examples WHERE full_text IS NOT NULL)
SELECT * FROM ({{scores_of_hits}})
