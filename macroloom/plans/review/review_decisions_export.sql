WITH sends AS (
    SELECT run_id, acted_at AS sent_at, action_id AS send_id, action_kind = 'publish' AS publish
    FROM review_actions
    WHERE action_kind IN ('send', 'publish')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY acted_at DESC, action_id DESC) = 1
), clicked AS (
    SELECT run_id, suggestion_id, arg_max(verdict, (acted_at, action_id)) AS verdict,
        arg_max(coalesce(replacement_text, ''), (acted_at, action_id)) AS clicked_text
    FROM distinct_clicks
    JOIN sends USING (run_id)
    WHERE (acted_at, action_id) < (sent_at, send_id)
    GROUP BY run_id, suggestion_id
)
SELECT run_id, ordinal, strftime(sent_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS decided_at, publish, suggestion_id,
    coalesce(verdict, own_status) AS status, coalesce(clicked_text, own_text) AS replacement_text
FROM starting_decisions
JOIN sends USING (run_id)
LEFT JOIN clicked USING (run_id, suggestion_id)
