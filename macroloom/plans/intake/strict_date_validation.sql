WITH cells (source, line_id, economy_id, cell, is_valid) AS (
    SELECT 'prepared_events', line_id, economy_id, NULL::VARCHAR, event_date IS NOT NULL FROM prepared_events
    UNION ALL SELECT 'macro_months', line_id, economy_id, NULL, daten IS NOT NULL FROM macro_months
    UNION ALL SELECT 'futures_curve', line_id, economy_id, NULL, curve_date IS NOT NULL FROM futures_curve
    UNION ALL SELECT 'side_series', line_id, economy_id, NULL, obs_date IS NOT NULL FROM side_series
    UNION ALL SELECT 'raw_events', line_id, economy_id, date_text,
        regexp_full_match(date_text, ' *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}) *')
        AND try_strptime(trim(date_text, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) IS NOT NULL
    FROM raw_events
    UNION ALL SELECT 'staff_forecasts', line_id, economy_id, gbdate,
        regexp_full_match(gbdate, ' *\d{8} *') AND try_strptime(trim(gbdate, ' '), '%Y%m%d') IS NOT NULL
    FROM staff_forecasts
    UNION ALL SELECT 'consensus_forecasts', line_id, economy_id, ym, regexp_full_match(ym, '\d{4}-(0[1-9]|1[0-2])')
    FROM consensus_forecasts
    UNION ALL SELECT 'panel_gaps', line_id, economy_id, ym, regexp_full_match(ym, '\d{4}-(0[1-9]|1[0-2])')
    FROM panel_gaps
), undated AS (
    SELECT source, line_id, economy_id, cell,
        if(cell IS NULL OR trim(cell, ' ') IN ('', 'NA', 'NaN', 'nan'), 'missing', 'invalid') AS problem
    FROM cells
    WHERE is_valid IS NOT TRUE
)
SELECT *,
    problem = 'invalid' AND row_number() OVER (PARTITION BY source, economy_id, problem ORDER BY line_id) = 1
        AS first_invalid
FROM undated
