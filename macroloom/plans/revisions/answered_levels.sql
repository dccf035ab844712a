-- The finite levels in each forecaster's final answer to a quarter. The ten-year forecast has h = 40.
WITH answers AS (
    SELECT *
    FROM survey_responses
    WHERE forecaster_id IS NOT NULL AND survey_year IS NOT NULL AND survey_quarter BETWEEN 1 AND 4
    QUALIFY row_number() OVER (
        PARTITION BY economy_id, forecaster_id, survey_year, survey_quarter ORDER BY response_id DESC) = 1
), levels AS (
    SELECT economy_id, forecaster_id, survey_year, survey_quarter, 'pgdp' AS variable,
        unnest([0, 1, 2, 3, 4, 40]) AS h, unnest([pgdp_0, pgdp_1, pgdp_2, pgdp_3, pgdp_4, pgdp_10y]) AS level
    FROM answers
    UNION ALL
    SELECT economy_id, forecaster_id, survey_year, survey_quarter, 'unemp',
        unnest([0, 1, 2, 3, 4]), unnest([unemp_0, unemp_1, unemp_2, unemp_3, unemp_4])
    FROM answers
)
SELECT * FROM levels WHERE isfinite(level)
