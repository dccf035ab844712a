SELECT line.line_id, line.economy_id, line.event_date, b.line_id AS brw_line_id, n.line_id AS ns_line_id,
    if(isfinite(b.obs_value), b.obs_value, NULL) AS brw, if(isfinite(n.obs_value), n.obs_value, NULL) AS ns
FROM prepared_events AS line
LEFT JOIN side_series AS b ON b.series = 'brw' AND b.economy_id = line.economy_id AND b.obs_date = line.event_date
LEFT JOIN side_series AS n ON n.series = 'ns' AND n.economy_id = line.economy_id AND n.obs_date = line.event_date
WHERE line.event_date IS NOT NULL
