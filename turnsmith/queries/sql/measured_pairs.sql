SELECT *,
       '### Human:' || chr(10) || context || chr(10) || '### Assistant:' || chr(10) || response AS text,
       (length(context) + length(response))::INTEGER AS combined_length,
       response_ts_epoch - context_ts_epoch AS time_gap_seconds
FROM ({{build_pairs}})
