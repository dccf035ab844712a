SELECT line_id, economy_id, series, nullif(ym, '') AS ym, possible, nzlb,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (line_id, economy_id, series, ym, possible, nzlb)))
        THEN COLUMNS(* EXCLUDE (line_id, economy_id, series, ym, possible, nzlb)) END AS "\0"
FROM consensus_forecasts
WHERE series IN ('bcff', 'bcei', 'combined') AND isfinite(rgdp_0)
