SELECT economy_id, survey_year, survey_quarter, variable, horizon, count(*) AS total,
    count(*) FILTER (cells.revised) AS revised,
    floor(100 * count(*) FILTER (cells.revised) / count(*) + 0.5)::INTEGER AS pct_revised
FROM (SELECT DISTINCT * FROM revision_values) AS cells
WHERE survey_year IS NOT NULL AND survey_quarter IS NOT NULL AND revision IS NOT NULL
GROUP BY economy_id, survey_year, survey_quarter, variable, horizon
