WITH inputs AS (
    SELECT economy_id, list(export) AS exports
    FROM (
        SELECT economy_id, nullif(series, 'panel') AS export FROM consensus_forecasts
        UNION SELECT economy_id, 'panel' FROM panel_gaps
        UNION SELECT economy_id, NULL FROM raw_events
    )
    GROUP BY economy_id
), month_counts AS (
    SELECT economy_id, count(DISTINCT month) AS months, min(month) AS first_month, max(month) AS last_month
    FROM first_consensus_lines
    GROUP BY economy_id
), panel_counts AS (
    SELECT economy_id, count(*) AS panel_rows, count(DISTINCT idn) AS forecasters
    FROM forecaster_panel_build
    GROUP BY economy_id
), event_counts AS (
    SELECT economy_id, count(try_strptime(trim(date_text, ' '), '%m/%d/%Y')) AS event_rows
    FROM raw_events
    GROUP BY economy_id
)
SELECT economy_id, coalesce(months, 0) AS months, coalesce(panel_rows, 0) AS panel_rows,
    coalesce(forecasters, 0) AS forecasters, coalesce(event_rows, 0) AS event_rows, first_month, last_month,
    coalesce(array_to_string(
        [name FOR name IN ['bcff', 'bcei', 'combined', 'panel'] IF NOT list_contains(exports, name)], ','), '')
        AS missing_exports
FROM inputs
LEFT JOIN month_counts USING (economy_id)
LEFT JOIN panel_counts USING (economy_id)
LEFT JOIN event_counts USING (economy_id)
