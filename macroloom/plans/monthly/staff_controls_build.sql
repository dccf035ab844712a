WITH firsts AS (
    SELECT economy_id, strftime(meeting_date, '%Y-%m') AS month, sheet,
        arg_min(COLUMNS('^d?(b1|f\d)$'), meeting_no) AS "\0"
    FROM staff_vintage_revisions
    GROUP BY economy_id, month, sheet
)
SELECT economy_id, month,
    g.b1 AS grgdpb1, g.f0 AS grgdpf0, g.f1 AS grgdpf1, g.f2 AS grgdpf2, g.f3 AS grgdpf3,
    g.db1 AS dgrgdpb1, g.df0 AS dgrgdpf0, g.df1 AS dgrgdpf1, g.df2 AS dgrgdpf2,
    p.b1 AS gpgdpb1, p.f0 AS gpgdpf0, p.f1 AS gpgdpf1, p.f2 AS gpgdpf2, p.f3 AS gpgdpf3,
    p.db1 AS dgpgdpb1, p.df0 AS dgpgdpf0, p.df1 AS dgpgdpf1, p.df2 AS dgpgdpf2,
    u.f0 AS unempf0
FROM (FROM firsts WHERE sheet = 'gRGDP') AS g
JOIN (FROM firsts WHERE sheet = 'gPGDP') AS p USING (economy_id, month)
JOIN (FROM firsts WHERE sheet = 'UNEMP') AS u USING (economy_id, month)
