SELECT economy_id, survey_year, survey_quarter, variable, horizon,
    count(revision) AS total,
    floor(100 * count(*) FILTER (revised) / nullif(total, 0) + 0.5)::INTEGER AS pct_revised,
    if(total >= 2, quantile_cont(revision, 0.05), NULL) AS p5,
    if(total >= 2, quantile_cont(revision, 0.5), NULL) AS p50,
    if(total >= 2, quantile_cont(revision, 0.95), NULL) AS p95
FROM revision_values
WHERE survey_year IS NOT NULL AND survey_quarter IS NOT NULL
GROUP BY economy_id, survey_year, survey_quarter, variable, horizon
