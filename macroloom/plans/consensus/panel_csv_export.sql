SELECT * EXCLUDE (month) REPLACE (nullif(ym, '') AS ym)
FROM finite_panel_lines
WHERE coalesce(df_4, dp_0, dg_0) IS NOT NULL
