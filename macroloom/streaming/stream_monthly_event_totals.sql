SELECT economy_id, month, count(*) AS n_events, sum(mp1) AS mp1, sum(ust2y) AS ust2y, sum(sp500) AS sp500,
    arg_min(COLUMNS('^(nfp_surp|nfp_12m|sp500_3m|slope_3m|bcom_3m|tr_skew)$'), event_date) AS "\0"
FROM last_event_lines
GROUP BY economy_id, month
