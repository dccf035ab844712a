SELECT run_id, suggestion_id, status, replacement_text, actions
FROM decision_log_upsert
JOIN (SELECT run_id, suggestion_id, count(*) AS actions FROM distinct_clicks GROUP BY ALL) USING (run_id, suggestion_id)
