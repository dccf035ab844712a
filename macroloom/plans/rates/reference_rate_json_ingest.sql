WITH files AS (
    SELECT file_id, economy_id, regexp_replace(file_text, '^\x{FEFF}', '') AS body,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.refRates[*]') AS elements
    FROM landed_files
    WHERE feed = 'ffr_json'
), elements AS (
    SELECT file_id, economy_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no FROM files
), texts AS (
    SELECT *, trim(element ->> 'effectiveDate', ' ') AS date_text, trim(element ->> 'percentRate', ' ') AS rate_text
    FROM elements
    WHERE (element ->> 'type') = 'EFFR'
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY element_no)::INTEGER AS record_no, economy_id,
    try_cast(date_text AS DATE) AS obs_date,
    CASE WHEN isfinite(try_cast(rate_text AS DOUBLE)) THEN try_cast(rate_text AS DOUBLE) END AS rate
FROM texts
WHERE regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND obs_date IS NOT NULL
