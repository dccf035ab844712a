-- Each series' first usable line per month, with numbers that aren't finite as null.
SELECT economy_id, ym AS month, series, possible, nzlb,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (line_id, economy_id, ym, series, possible, nzlb)))
        THEN COLUMNS(* EXCLUDE (line_id, economy_id, ym, series, possible, nzlb)) END AS "\0"
FROM consensus_forecasts
WHERE regexp_full_match(ym, '\d{4}-(0[1-9]|1[0-2])') AND isfinite(rgdp_0) AND series IN ('bcff', 'bcei', 'combined')
QUALIFY row_number() OVER (PARTITION BY economy_id, ym, series ORDER BY line_id) = 1
