WITH lines AS (
    SELECT economy_id, month, series, round(COLUMNS(* EXCLUDE (economy_id, month, series)), 5) AS "\0"
    FROM first_consensus_lines
), factors AS (
    SELECT economy_id, strftime(obs_date, '%Y-%m') AS month,
        first(value ORDER BY line_id) FILTER (series = 'gss_pc1') AS gss_pc1,
        first(value ORDER BY line_id) FILTER (series = 'gss_pc2') AS gss_pc2
    FROM (SELECT *, if(isfinite(obs_value), round(obs_value, 5), NULL) AS value FROM side_series)
    GROUP BY economy_id, month
), controls AS (
    SELECT economy_id, month, round(COLUMNS('^(ffr|ebp|gs1|dgdp|dunemp|dl.*)$'), 5) AS "\0" FROM last_macro_lines
), vectors AS (
    SELECT *,
        if(coalesce(dp_0, dp_1, dp_2, dp_3, dp_4) IS NULL, NULL, [dp_0, dp_1, dp_2, dp_3, dp_4]) AS cbi_cpi,
        if(coalesce(dg_0, dg_1, dg_2, dg_3, dg_4) IS NULL, NULL, [dg_0, dg_1, dg_2, dg_3, dg_4]) AS cbi_rgdp,
        if(coalesce(df_0, df_1, df_2, df_3, df_4) IS NULL, NULL, [df_0, df_1, df_2, df_3, df_4]) AS cbi_ffr,
        if(coalesce(du_0, du_1, du_2, du_3, du_4) IS NULL, NULL, [du_0, du_1, du_2, du_3, du_4]) AS cbi_un,
        if(coalesce(cpi_0, cpi_1, cpi_2, cpi_3, cpi_4) IS NULL, NULL, [cpi_0, cpi_1, cpi_2, cpi_3, cpi_4]) AS raw_cpi,
        [rgdp_0, rgdp_1, rgdp_2, rgdp_3, rgdp_4] AS raw_rgdp,
        if(coalesce(ff_0, ff_1, ff_2, ff_3, ff_4) IS NULL, NULL, [ff_0, ff_1, ff_2, ff_3, ff_4]) AS raw_ffr,
        if(coalesce(un_0, un_1, un_2, un_3, un_4) IS NULL, NULL, [un_0, un_1, un_2, un_3, un_4]) AS raw_un,
        [gpcpif0, gpcpif1, gpcpif2, gpcpif3, gpcpif4] AS staff_cpi,
        [grgdpf0, grgdpf1, grgdpf2, grgdpf3, grgdpf4] AS staff_rgdp,
        [unempf0, unempf1, unempf2, unempf3, unempf4] AS staff_un,
        [ffr0, ffr1, ffr2, ffr3, ffr4] AS staff_ffr
    FROM lines
)
SELECT economy_id, month, own.series, month[1:4]::INTEGER AS year,
    coalesce(bcff.nzlb != 0, true) AS nzlb, bcff.possible = 1 AS scheduled,
    own.cbi_cpi, own.cbi_rgdp, own.cbi_ffr, bcei.cbi_un, own.raw_cpi, own.raw_rgdp, own.raw_ffr, bcei.raw_un,
    own.mp1, own.ff4, own.ed4, own.mps, own.mp1_std, own.ff4_std, own.ed4_std, own.mps_std,
    bcff.nfp_surp, bcff.nfp_12m, bcff.sp500_3m, bcff.slope_3m, bcff.bcom_3m, bcff.tr_skew,
    bcff.staff_cpi, bcff.staff_rgdp, bcff.staff_un, bcff.staff_ffr,
    controls.* EXCLUDE (economy_id, month), gss_pc1, gss_pc2
FROM vectors AS own
LEFT JOIN (FROM vectors WHERE series = 'bcff') AS bcff USING (economy_id, month)
LEFT JOIN (FROM vectors WHERE series = 'bcei') AS bcei USING (economy_id, month)
LEFT JOIN controls USING (economy_id, month)
LEFT JOIN factors USING (economy_id, month)
