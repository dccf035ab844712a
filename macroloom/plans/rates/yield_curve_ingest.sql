SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no)::INTEGER AS record_no, economy_id, feed,
    dates[1] AS obs_date,
    numbers[list_position(names, 'SVENY01')] AS rate_1y,
    numbers[list_position(names, 'SVENY02')] AS rate_2y
FROM csv_data_lines
WHERE feed IN ('curve_web', 'curve_local') AND list_has_all(names, ['SVENY01', 'SVENY02']) AND dates[1] IS NOT NULL
