SELECT split, count(*) FILTER (turns >= 2) AS n_dialogues, count(*) FILTER (turns < 2) AS n_too_short,
       min(turns) FILTER (turns >= 2) AS min_turns, max(turns) FILTER (turns >= 2) AS max_turns
FROM (SELECT split, least(count(*), 5)::INTEGER AS turns FROM pair_splits GROUP BY split, dialogue_id)
GROUP BY split
