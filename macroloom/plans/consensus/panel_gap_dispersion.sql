WITH lines AS (
    SELECT *
    FROM finite_panel_lines
    WHERE idn IS NOT NULL AND month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY economy_id, idn, month ORDER BY line_id DESC) = 1
), own_gaps AS (
    UNPIVOT lines ON COLUMNS('^d[pgf]_\d$') INTO NAME name VALUE gap
), consensus_gaps AS (
    UNPIVOT (FROM first_consensus_lines WHERE series = 'bcff')
    ON COLUMNS('^d[pgf]_\d$') INTO NAME name VALUE consensus_gap
)
SELECT economy_id, month,
    CASE name[2] WHEN 'p' THEN 'cpi' WHEN 'g' THEN 'rgdp' ELSE 'ffr' END AS variable, name[4]::INTEGER AS h,
    count(*) AS n,
    if(n >= 2, quantile_cont(gap, 0.05), NULL) AS p5,
    if(n >= 2, quantile_cont(gap, 0.5), NULL) AS p50,
    if(n >= 2, quantile_cont(gap, 0.95), NULL) AS p95,
    consensus_gap
FROM own_gaps
LEFT JOIN consensus_gaps USING (economy_id, month, name)
GROUP BY economy_id, month, name, consensus_gap
