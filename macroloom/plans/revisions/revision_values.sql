-- Every response row's eighteen revision cells, one per row, with the number that each holds.
WITH cells AS (
    SELECT response_id, economy_id, forecaster_id, survey_year, survey_quarter, 'cpi' AS variable,
        unnest(['h-1', 'h0', 'h1', 'h2', 'h3', 'B', 'C', '5Y', '10Y']) AS horizon,
        unnest([rcpi_0, rcpi_1, rcpi_2, rcpi_3, rcpi_4, rcpi_b, rcpi_c, rcpi_5y, rcpi_10y]) AS cell
    FROM survey_responses
    UNION ALL
    SELECT response_id, economy_id, forecaster_id, survey_year, survey_quarter, 'gdp',
        unnest(['h-1', 'h0', 'h1', 'h2', 'h3', 'B', 'C', 'D', '10Y']),
        unnest([rrgdp0, rrgdp2, rrgdp3, rrgdp4, rrgdp5, rrgdpb, rrgdpc, rrgdpd, rrgdp10])
    FROM survey_responses
)
SELECT *,
    CASE WHEN regexp_full_match(cell, '[ 0-9eE.+-]+') AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE) END AS revision,
    abs(revision) > if(variable = 'cpi', 0, 0.05)::DOUBLE AS revised
FROM cells
