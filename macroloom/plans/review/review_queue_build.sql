WITH clicked AS (
    SELECT run_id, suggestion_id, arg_max(verdict, (acted_at, action_id)) AS verdict,
        arg_max(coalesce(replacement_text, ''), (acted_at, action_id)) AS clicked_text
    FROM distinct_clicks
    GROUP BY run_id, suggestion_id
)
SELECT run_id, ordinal, suggestion_id, category,
    coalesce(verdict, own_status) AS status,
    coalesce(clicked_text, own_text) AS replacement_text,
    coalesce(nullif(rationale, ''), 'No rationale provided.') AS rationale,
    nullif(concat(right(context_before, 140), '[target]', left(context_after, 140)), '[target]') AS context,
    row_number() OVER (PARTITION BY run_id ORDER BY status != 'pending', ordinal)::INTEGER AS queue_rank,
    queue_rank = 1 AND status = 'pending' AS is_next
FROM starting_decisions
LEFT JOIN clicked USING (run_id, suggestion_id)
