WITH offered AS (
    SELECT *, unnest(['all', 'grammar', 'style', 'content']) AS category_filter FROM review_queue_build
)
SELECT run_id, category_filter,
    count(*) FILTER (category_filter IN ('all', category)) AS suggestions,
    count(*) FILTER (category_filter IN ('all', category) AND status = 'pending') AS pending,
    min(ordinal) FILTER (category_filter IN ('all', category) AND status = 'pending') AS next_ordinal
FROM offered
GROUP BY run_id, category_filter
