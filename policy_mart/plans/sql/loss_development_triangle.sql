WITH c AS (SELECT claim_id, PROD_LINE, year(accident_date) AS y, reported_date FROM claims
           WHERE PROD_LINE IS NOT NULL AND accident_date IS NOT NULL AND year(accident_date) <= 2017),
g AS (SELECT PROD_LINE, y, unnest(range(1, 2019 - y)) AS age FROM (SELECT DISTINCT PROD_LINE, y FROM c))
SELECT g.PROD_LINE, CAST(g.y AS INTEGER) AS accident_year, CAST(g.age AS INTEGER) AS age,
       CAST(coalesce((SELECT sum(coalesce(PAID_AMT, 0) + coalesce(RESERVE_CHG_AMT, 0)) FROM c JOIN claim_movements m USING (claim_id)
                      WHERE c.PROD_LINE = g.PROD_LINE AND c.y = g.y AND year(m.booked_date) < g.y + g.age), 0) AS DECIMAL(19,2)) AS incurred,
       (SELECT count(*) FROM c WHERE c.PROD_LINE = g.PROD_LINE AND c.y = g.y AND year(c.reported_date) < g.y + g.age) AS n_reported
FROM g
