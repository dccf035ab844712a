WITH lines AS (
    SELECT line_id, economy_id,
        try_strptime(trim(date_text, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE AS event_date,
        CASE WHEN isfinite(try_cast(COLUMNS('^(ff[23]|ed[2-8])$') AS DOUBLE))
            THEN try_cast(COLUMNS('^(ff[23]|ed[2-8])$') AS DOUBLE) END AS "jk_\0"
    FROM raw_events
)
SELECT * EXCLUDE (line_id),
    EXISTS (
        FROM lines AS later
        WHERE later.economy_id = lines.economy_id AND date_diff('month', lines.event_date, later.event_date) = 1
    )::INTEGER AS ff2_next_month_row
FROM lines
WHERE event_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY economy_id, event_date ORDER BY line_id DESC) = 1
