WITH touches AS (
    SELECT run_id, count(*) AS touched
    FROM review_inbox_load
    SEMI JOIN distinct_clicks USING (run_id, suggestion_id)
    GROUP BY run_id
), sent AS (
    SELECT run_id, count(DISTINCT action_id) AS sends
    FROM review_actions
    WHERE action_kind IN ('send', 'publish')
    GROUP BY run_id
)
SELECT run_id, total, pending, accepted, rejected, coalesce(touched, 0) AS touched, coalesce(sends, 0) AS sends, done
FROM review_status_counts
LEFT JOIN touches USING (run_id)
LEFT JOIN sent USING (run_id)
