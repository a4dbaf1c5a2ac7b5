WITH s AS (SELECT AGENCY_ID AS a, PROD_ABBR AS p FROM agency_figures WHERE PROD_ABBR IS NOT NULL
           GROUP BY ALL HAVING sum(WRTN_PREM_AMT) > 0),
n AS (SELECT p, count(*) AS n FROM s GROUP BY p),
f AS (SELECT x.p, y.p AS q, count(*) / any_value(n.n) AS follow FROM s x JOIN s y USING (a) JOIN n ON n.p = x.p GROUP BY x.p, y.p),
o AS (SELECT a.a, n.p AS q FROM (SELECT DISTINCT a FROM s) a, n WHERE (a.a, n.p) NOT IN (SELECT (a, p) FROM s))
SELECT o.a AS AGENCY_ID, o.q AS PROD_ABBR, sum(coalesce(f.follow, 0)) / count(*) AS score
FROM o JOIN s ON s.a = o.a LEFT JOIN f ON f.p = s.p AND f.q = o.q GROUP BY o.a, o.q
