-- Every non-empty line after a text file's header, as trimmed cells beside the header's trimmed names.
WITH files AS (
    SELECT file_id, economy_id, feed,
        regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM landed_files
), numbered AS (
    SELECT file_id, economy_id, feed, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), lines AS (
    SELECT *, [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells FROM numbered WHERE line != ''
), headers AS (
    SELECT file_id, min(line_no) AS header_no, arg_min(cells, line_no) AS names
    FROM lines
    WHERE feed NOT IN ('curve_web', 'curve_local') OR starts_with(line, 'Date,')
    GROUP BY file_id
)
SELECT file_id, economy_id, feed, line_no, names, cells,
    [CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN try_cast(cell AS DATE) END FOR cell IN cells] AS dates,
    [CASE WHEN regexp_full_match(cell, '[0-9eE.+-]+') AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE) END FOR cell IN cells] AS numbers
FROM lines
JOIN headers USING (file_id)
WHERE line_no > header_no
