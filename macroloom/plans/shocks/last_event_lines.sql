-- Each announcement's last line, with its breakevens, and with numbers that aren't finite as null.
WITH events AS (
    SELECT line_id, economy_id, event_date, main, unscheduled, nzlb, possible, scheduled,
        CASE WHEN isfinite(
            COLUMNS(* EXCLUDE (line_id, economy_id, event_date, main, unscheduled, nzlb, possible, scheduled)))
            THEN COLUMNS(* EXCLUDE (line_id, economy_id, event_date, main, unscheduled, nzlb, possible, scheduled))
            END AS "\0"
    FROM prepared_events
    WHERE event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY economy_id, event_date ORDER BY line_id DESC) = 1
)
SELECT *, strftime(event_date, '%Y-%m') AS month,
    ust5y - tips5y AS bei5y, ust10y - tips10y AS bei10y, ust30y - tips30y AS bei30y
FROM events
