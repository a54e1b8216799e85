SELECT example_id, tech_hits, tech_score, resolution_score, user_turns AS num_turns,
       turn_score, substance_score, penalty, composite_score
FROM ({{scored_examples}})
