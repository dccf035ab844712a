WITH changes AS (
    SELECT economy_id, survey_year, survey_quarter, variable, horizon, revision FROM forecaster_revisions
    UNION ALL
    SELECT economy_id, report_year, report_quarter, variable, 'h-1', error FROM nowcast_errors
), marked AS (
    SELECT *, CASE WHEN abs(revision) > 0.05::DOUBLE THEN revision END AS large FROM changes
)
SELECT economy_id, survey_year, survey_quarter, variable, horizon,
    count(*) AS total,
    count(large) AS n,
    floor(100 * n / total + 0.5)::INTEGER AS pct_revised,
    if(n >= 2, quantile_cont(large, 0.05), NULL) AS p5,
    if(n >= 2, quantile_cont(large, 0.5), NULL) AS p50,
    if(n >= 2, quantile_cont(large, 0.95), NULL) AS p95
FROM marked
GROUP BY economy_id, survey_year, survey_quarter, variable, horizon
