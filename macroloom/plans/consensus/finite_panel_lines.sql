-- The panel lines with numbers that aren't finite as null, and with `month` set where `ym` is valid.
SELECT line_id, economy_id, idn, ym, if(isfinite(COLUMNS('^d[pgf]_\d$')), COLUMNS('^d[pgf]_\d$'), NULL) AS "\0",
    bcff_time, CASE WHEN regexp_full_match(ym, '\d{4}-(0[1-9]|1[0-2])') THEN ym END AS month
FROM panel_gaps
