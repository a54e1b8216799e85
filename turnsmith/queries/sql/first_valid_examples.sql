WITH valid AS (
    SELECT (row_number() OVER (ORDER BY example_id))::INTEGER AS pos, example_id, reference_answer
    FROM ({{usable_examples}})
),
skipped AS (
    SELECT example_id
    FROM chat_examples ANTI JOIN valid USING (example_id)
    WHERE split = 'test' AND coalesce(example_id < (SELECT example_id FROM valid WHERE pos = 100), true)
)
SELECT *, (SELECT count(*) FROM skipped) AS n_skipped FROM valid WHERE pos <= 100
