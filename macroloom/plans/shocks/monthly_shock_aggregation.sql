SELECT economy_id, month, shock, count(*) AS n_events,
    arg_max(value, event_date) FILTER (main = 1) AS month_main,
    arg_min(value, event_date) AS month_first,
    arg_max(value, event_date) AS month_last,
    sum(value) AS month_sum
FROM (UNPIVOT last_event_lines ON mp1, ff4, ed4 INTO NAME shock VALUE value)
GROUP BY economy_id, month, shock
