WITH records AS (
    SELECT file_id, line_no, economy_id, feed,
        dates[coalesce(
            CASE WHEN feed != 'bill_mirror' THEN list_position(names, 'observation_date') END,
            list_position(names, 'date'))] AS obs_date,
        CASE feed
            WHEN 'ffr_csv' THEN list_position(names, 'DFF')
            WHEN 'bill_csv' THEN list_position(names, 'DGS3MO')
            WHEN 'bill_mirror' THEN coalesce(list_position(names, 'yield_3m'), len(names))
        END AS rate_position,
        numbers[rate_position] AS rate
    FROM csv_data_lines
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no)::INTEGER AS record_no,
    economy_id, feed, obs_date, rate
FROM records
WHERE obs_date IS NOT NULL AND rate_position IS NOT NULL
