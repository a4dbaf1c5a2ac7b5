WITH y AS (SELECT AGENCY_ID, sum(PRD_ERND_PREM_AMT) AS e, CAST(sum(PRD_ERND_PREM_AMT) AS DOUBLE) AS w, CAST(sum(PRD_INCRD_LOSSES_AMT) AS DOUBLE) AS l
           FROM agency_figures
           WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL AND PRD_ERND_PREM_AMT IS NOT NULL AND PRD_INCRD_LOSSES_AMT IS NOT NULL
           GROUP BY AGENCY_ID, STAT_PROFILE_DATE_YEAR HAVING sum(PRD_ERND_PREM_AMT) > 0),
a AS (SELECT AGENCY_ID, count(*) AS n, CAST(sum(e) AS DECIMAL(19,2)) AS e, sum(w) AS w, sum(l) / sum(w) AS x FROM y GROUP BY 1),
v AS (SELECT sum(y.w * (y.l / y.w - a.x) ** 2) AS ss FROM y JOIN a USING (AGENCY_ID)),
m AS (SELECT sum(w) AS w, sum(w * x) / sum(w) AS x, sum(w * w) AS ww, count(*) AS i, sum(n - 1) AS f FROM a),
s AS (SELECT CASE WHEN f > 0 THEN ss / f ELSE 0 END AS s2 FROM v, m),
t AS (SELECT greatest(CASE WHEN m.w ** 2 <> m.ww THEN m.w * ((SELECT sum(a.w * (a.x - m.x) ** 2) FROM a) - (m.i - 1) * s2) / (m.w ** 2 - m.ww) ELSE 0 END, 0) AS a FROM m, s),
z AS (SELECT a.*, CASE WHEN a.w * t.a + s2 <> 0 THEN a.w * t.a / (a.w * t.a + s2) ELSE 0 END AS z FROM a, t, s),
g AS (SELECT CASE WHEN sum(z) > 0 THEN sum(z * x) / sum(z) ELSE (SELECT x FROM m) END AS g FROM z)
SELECT AGENCY_ID, n AS n_years, e AS earned, x AS loss_ratio, z AS credibility, z * x + (1 - z) * g AS expected FROM z, g
