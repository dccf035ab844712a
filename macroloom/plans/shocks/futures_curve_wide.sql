WITH points AS (
    SELECT economy_id, curve_date, horizon, arg_min(modified * source_ed2 / 12.5, line_id) AS value
    FROM futures_curve
    WHERE curve_date IS NOT NULL AND isfinite(modified) AND isfinite(source_ed2)
        AND regexp_full_match(horizon, 'FF2|ED[2-8]')
    GROUP BY economy_id, curve_date, horizon
), curves AS (
    SELECT economy_id, curve_date, map_from_entries(list((horizon, value))) AS curve
    FROM points
    GROUP BY economy_id, curve_date
)
SELECT economy_id, curve_date, curve['FF2'] AS ff2, curve['ED2'] AS ed2, curve['ED3'] AS ed3, curve['ED4'] AS ed4,
    curve['ED5'] AS ed5, curve['ED6'] AS ed6, curve['ED7'] AS ed7, curve['ED8'] AS ed8,
    cardinality(curve) = 8 AS complete
FROM curves
