WITH answers AS (
    SELECT economy_id, forecaster_id, survey_year, survey_quarter, response_id,
        4 * survey_year + survey_quarter AS quarter_no,
        if(isfinite(COLUMNS('^(pgdp|unemp)_[01]$')), COLUMNS('^(pgdp|unemp)_[01]$'), NULL) AS "\0"
    FROM survey_responses
    WHERE forecaster_id IS NOT NULL AND survey_year IS NOT NULL AND survey_quarter BETWEEN 1 AND 4
    QUALIFY row_number() OVER (PARTITION BY economy_id, forecaster_id, quarter_no ORDER BY response_id DESC) = 1
)
SELECT now.economy_id, now.forecaster_id, now.survey_year, now.survey_quarter, now.response_id,
    now.pgdp_0 AS pgdp_nowcast, now.pgdp_0 - earlier.pgdp_1 AS pgdp_revision,
    now.unemp_0 AS unemp_nowcast, now.unemp_0 - earlier.unemp_1 AS unemp_revision
FROM answers AS now
LEFT JOIN answers AS earlier
    ON earlier.economy_id = now.economy_id AND earlier.forecaster_id = now.forecaster_id
    AND earlier.quarter_no = now.quarter_no - 1
QUALIFY row_number() OVER (PARTITION BY now.economy_id, now.forecaster_id ORDER BY now.quarter_no DESC) = 1
