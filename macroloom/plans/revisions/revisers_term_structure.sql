-- Both variables' term structures over revisers only, without last quarter's error.
SELECT economy_id, survey_year, survey_quarter, variable, horizon,
    count(revision) AS total,
    count(*) FILTER (revised) AS n,
    floor(100 * n / nullif(total, 0) + 0.5)::INTEGER AS pct_revised,
    if(n >= 2, quantile_cont(revision, 0.05) FILTER (revised), NULL) AS p5,
    if(n >= 2, quantile_cont(revision, 0.5) FILTER (revised), NULL) AS p50,
    if(n >= 2, quantile_cont(revision, 0.95) FILTER (revised), NULL) AS p95
FROM revision_values
WHERE survey_year IS NOT NULL AND survey_quarter IS NOT NULL AND horizon != 'h-1'
GROUP BY economy_id, survey_year, survey_quarter, variable, horizon
