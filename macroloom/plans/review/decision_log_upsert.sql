SELECT run_id, suggestion_id,
    coalesce(arg_max(verdict, (acted_at, action_id)), 'pending') AS status,
    arg_max(coalesce(replacement_text, ''), (acted_at, action_id)) AS replacement_text,
    arg_max(action_id, (acted_at, action_id)) AS last_action_id
FROM distinct_clicks
GROUP BY run_id, suggestion_id
