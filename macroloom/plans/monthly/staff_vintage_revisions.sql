WITH map_lines AS (
    SELECT economy_id, line_no,
        [CASE WHEN regexp_full_match(cell, '\d{8}') THEN try_strptime(cell, '%Y%m%d')::DATE END FOR cell IN cells]
            AS days,
        days[list_position(names, 'FOMCdate')] AS meeting_date,
        days[list_position(names, 'GBdate')] AS edition_date
    FROM csv_data_lines
    WHERE file_id IN (SELECT max(file_id) FROM landed_files WHERE feed = 'meeting_map' GROUP BY economy_id)
), meetings AS (
    SELECT economy_id, meeting_date, edition_date, row_number() OVER in_order::INTEGER AS meeting_no,
        date_diff('quarter', lag(edition_date) OVER in_order, edition_date)::INTEGER AS quarter_step
    FROM map_lines
    WHERE meeting_date IS NOT NULL AND edition_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY economy_id ORDER BY meeting_date, line_no)
)
SELECT economy_id, meeting_no, sheet, meeting_date, edition_date, quarter_step, b1, f0, f1, f2, f3, f4,
    b1 - CASE sign(quarter_step) WHEN 0 THEN lag(b1) OVER in_order WHEN 1 THEN lag(f0) OVER in_order END AS db1,
    f0 - CASE sign(quarter_step) WHEN 0 THEN lag(f0) OVER in_order WHEN 1 THEN lag(f1) OVER in_order END AS df0,
    f1 - CASE sign(quarter_step) WHEN 0 THEN lag(f1) OVER in_order WHEN 1 THEN lag(f2) OVER in_order END AS df1,
    f2 - CASE sign(quarter_step) WHEN 0 THEN lag(f2) OVER in_order WHEN 1 THEN lag(f3) OVER in_order END AS df2,
    f3 - CASE sign(quarter_step) WHEN 0 THEN lag(f3) OVER in_order WHEN 1 THEN lag(f4) OVER in_order END AS df3
FROM (SELECT *, unnest(['gRGDP', 'gPGDP', 'UNEMP']) AS sheet FROM meetings)
LEFT JOIN staff_editions USING (economy_id, sheet, edition_date)
WINDOW in_order AS (PARTITION BY economy_id, sheet ORDER BY meeting_no)
