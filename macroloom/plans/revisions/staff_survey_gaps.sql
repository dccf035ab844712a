WITH editions AS (
    SELECT economy_id, CASE sheet WHEN 'gPGDP' THEN 'pgdp' WHEN 'UNEMP' THEN 'unemp' END AS variable, edition_date,
        year(edition_date) AS survey_year, quarter(edition_date) AS survey_quarter, [f0, f1, f2, f3, f4] AS forecasts
    FROM staff_editions
    QUALIFY row_number() OVER (
        PARTITION BY economy_id, sheet, survey_year, survey_quarter ORDER BY edition_date DESC) = 1
)
SELECT economy_id, forecaster_id, survey_year, survey_quarter, variable, h, edition_date,
    forecasts[h + 1] AS staff, level AS survey, staff - level AS gap
FROM answered_levels
JOIN editions USING (economy_id, variable, survey_year, survey_quarter)
WHERE staff IS NOT NULL
