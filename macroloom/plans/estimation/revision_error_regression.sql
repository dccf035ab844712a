WITH pairs AS (
    SELECT economy_id, variable, revision, error,
        regr_intercept(error, revision) OVER fit AS alpha,
        regr_slope(error, revision) OVER fit AS beta,
        revision - avg(revision) OVER fit AS centered
    FROM nowcast_errors
    JOIN (FROM forecaster_revisions WHERE horizon = 'h0')
        USING (economy_id, forecaster_id, survey_year, survey_quarter, variable)
    WINDOW fit AS (PARTITION BY economy_id, variable)
)
SELECT economy_id, variable, count(*) AS n, alpha, beta,
    sqrt(sum((centered * (error - alpha - beta * revision)) ** 2) * n / (n - 2)) / sum(centered ** 2) AS se
FROM pairs
GROUP BY economy_id, variable, alpha, beta
HAVING n >= 10 AND max(revision) - min(revision) > 1e-9
