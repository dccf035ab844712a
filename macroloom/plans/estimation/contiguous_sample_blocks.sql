WITH months AS (
    SELECT economy_id, month, month_no - lag(month_no) OVER (PARTITION BY economy_id ORDER BY month) - 1 AS gap
    FROM last_macro_lines
    WHERE month BETWEEN '1993-01' AND '2025-12' AND month NOT BETWEEN '2020-03' AND '2021-03' AND zlb IS DISTINCT FROM 1
), labelled AS (
    SELECT *,
        count(*) FILTER (gap IS DISTINCT FROM 0) OVER (PARTITION BY economy_id ORDER BY month)::INTEGER AS block_no
    FROM months
)
SELECT economy_id, block_no, min(month) AS first_month, max(month) AS last_month, count(*)::INTEGER AS months,
    nullif(max(gap), 0)::INTEGER AS gap_before,
    row_number() OVER (PARTITION BY economy_id ORDER BY count(*) DESC, block_no) = 1 AS is_longest
FROM labelled
GROUP BY economy_id, block_no
