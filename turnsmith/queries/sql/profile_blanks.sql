WITH cells (column_name, n_blank) AS (
              SELECT 'dialogue_id', count(*) FILTER (coalesce(trim(dialogue_id, ' '), '') = '') FROM utterances
    UNION ALL SELECT 'timestamp_text', count(*) FILTER (coalesce(trim(timestamp_text, ' '), '') = '') FROM utterances
    UNION ALL SELECT 'speaker', count(*) FILTER (coalesce(trim(speaker, ' '), '') = '') FROM utterances
    UNION ALL SELECT 'addressee', count(*) FILTER (coalesce(trim(addressee, ' '), '') = '') FROM utterances
    UNION ALL SELECT 'message', count(*) FILTER (coalesce(trim(message, ' '), '') = '') FROM utterances
)
SELECT column_name, n_blank, 100 * n_blank / (SELECT nullif(count(*), 0) FROM utterances) AS pct
FROM cells
