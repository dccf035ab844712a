WITH main_events AS (
    SELECT economy_id, month, event_date, mp1, unscheduled
    FROM last_event_lines
    WHERE main = 1 AND mp1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY economy_id, month ORDER BY event_date DESC) = 1
)
SELECT economy_id, month, event_date, mp1 AS shock, coalesce(mp1, 0) AS shock_or_zero,
    coalesce(unscheduled = 1, false) AS unscheduled,
    CASE
        WHEN month NOT BETWEEN '1993-01' AND '2025-12' THEN 'years'
        WHEN month BETWEEN '2020-03' AND '2021-03' THEN 'covid'
        WHEN zlb = 1 THEN 'zlb'
    END AS excluded_by
FROM last_macro_lines
LEFT JOIN main_events USING (economy_id, month)
