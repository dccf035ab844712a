WITH levels AS (
    SELECT *, 4 * survey_year + survey_quarter AS quarter_no FROM answered_levels WHERE h < 40 OR survey_quarter = 1
)
SELECT now.economy_id, now.forecaster_id, now.survey_year, now.survey_quarter, now.variable,
    if(now.h = 40, '10Y', 'h' || now.h) AS horizon,
    now.level AS forecast, earlier.level AS previous, now.level - earlier.level AS revision
FROM levels AS now
JOIN levels AS earlier
    ON earlier.economy_id = now.economy_id AND earlier.forecaster_id = now.forecaster_id
    AND earlier.variable = now.variable
    AND earlier.quarter_no = now.quarter_no - if(now.h = 40, 4, 1)
    AND earlier.h = if(now.h = 40, 40, now.h + 1)
