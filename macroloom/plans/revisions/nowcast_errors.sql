WITH releases AS (
    SELECT economy_id, series AS variable, year(obs_date) AS survey_year, quarter(obs_date) AS survey_quarter,
        released_on, obs_value
    FROM side_series
    WHERE released_on IS NOT NULL AND isfinite(obs_value)
    QUALIFY row_number() OVER (
        PARTITION BY economy_id, series, survey_year, survey_quarter ORDER BY released_on, line_id DESC) = 1
)
SELECT economy_id, forecaster_id, survey_year, survey_quarter, variable,
    if(survey_quarter = 4, survey_year + 1, survey_year) AS report_year,
    if(survey_quarter = 4, 1, survey_quarter + 1) AS report_quarter,
    released_on, level AS nowcast, obs_value AS first_release, obs_value - level AS error
FROM answered_levels
JOIN releases USING (economy_id, variable, survey_year, survey_quarter)
WHERE h = 0
