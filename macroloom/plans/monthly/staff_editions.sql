-- The last line of every dated edition and sheet, with numbers that aren't finite as null.
SELECT economy_id, sheet,
    CASE WHEN regexp_full_match(gbdate, ' *\d{8} *') THEN try_strptime(trim(gbdate), '%Y%m%d')::DATE END
        AS edition_date,
    if(isfinite(COLUMNS('^(b1|f\d)$')), COLUMNS('^(b1|f\d)$'), NULL) AS "\0"
FROM staff_forecasts
WHERE edition_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY economy_id, sheet, edition_date ORDER BY line_id DESC) = 1
