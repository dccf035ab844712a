-- Each economy's last line per month, with numbers that aren't finite as null.
SELECT economy_id, strftime(daten, '%Y-%m') AS month, 12 * year(daten) + month(daten) AS month_no, line_id,
    min(line_id) OVER (PARTITION BY economy_id, month) AS first_line_id, daten, zlb,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (line_id, economy_id, daten, zlb)))
        THEN COLUMNS(* EXCLUDE (line_id, economy_id, daten, zlb)) END AS "\0"
FROM macro_months
WHERE daten IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY economy_id, month ORDER BY line_id DESC) = 1
