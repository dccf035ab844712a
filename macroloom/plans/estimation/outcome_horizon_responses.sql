WITH levels AS (
    SELECT economy_id, month, month_no, unnest(['unrate', 'ffr', 'ebp', 'cpi', 'pce', 'ip']) AS outcome,
        unnest([unrate, ffr, ebp] || [100 * ln(if(price > 0, price, NULL)) FOR price IN [cpiaucsl, pcepi, indpro]])
            AS level
    FROM last_macro_lines
)
SELECT now.economy_id, now.month, now.outcome, (ahead.month_no - now.month_no)::INTEGER AS h,
    ahead.level AS level_ahead, ahead.level - base.level AS response
FROM levels AS now
JOIN levels AS base
    ON base.economy_id = now.economy_id AND base.outcome = now.outcome AND base.month_no = now.month_no - 1
JOIN levels AS ahead
    ON ahead.economy_id = now.economy_id AND ahead.outcome = now.outcome
    AND ahead.month_no BETWEEN now.month_no AND now.month_no + 24
WHERE response IS NOT NULL
