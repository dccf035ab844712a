WITH side_lines AS (
    SELECT economy_id, strftime(obs_date, '%Y-%m') AS month, series, if(isfinite(obs_value), obs_value, NULL) AS value
    FROM side_series
    QUALIFY row_number() OVER (PARTITION BY economy_id, month, series ORDER BY line_id DESC) = 1
), side_months AS (
    SELECT economy_id, month, map_from_entries(list((series, value))) AS side FROM side_lines GROUP BY economy_id, month
)
SELECT economy_id, month, daten,
    side['tffr'] AS tffr,
    side['tffr'] - lag(side['tffr']) OVER (PARTITION BY economy_id ORDER BY month) AS dtffr,
    coalesce(side['y2'], mean_2y) AS var_y2,
    coalesce(side['logcpi'], 100 * ln(CASE WHEN cpiaucsl > 0 THEN cpiaucsl END)) AS var_logcpi,
    coalesce(side['logip'], 100 * ln(CASE WHEN indpro > 0 THEN indpro END)) AS var_logip,
    coalesce(side['ebp'], ebp) AS var_ebp,
    side['nfp_surp'] AS varctl_nfp_surp, side['nfp_12m'] AS varctl_nfp_12m, side['sp500_3m'] AS varctl_sp500_3m,
    side['slope_3m'] AS varctl_slope_3m, side['bcom_3m'] AS varctl_bcom_3m, side['tr_skew'] AS varctl_tr_skew
FROM last_macro_lines
LEFT JOIN side_months USING (economy_id, month)
LEFT JOIN monthly_yield_means USING (economy_id, month)
