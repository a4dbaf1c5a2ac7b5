WITH rows AS (
  SELECT AGENCY_ID, PROD_ABBR, STAT_PROFILE_DATE_YEAR AS year, PRD_ERND_PREM_AMT - PRD_INCRD_LOSSES_AMT AS net
  FROM agency_figures WHERE PROD_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL
),
years AS (
  SELECT AGENCY_ID, year FROM (
    SELECT AGENCY_ID, year, row_number() OVER (PARTITION BY AGENCY_ID ORDER BY year DESC) AS r
    FROM (SELECT DISTINCT AGENCY_ID, year FROM rows)) WHERE r <= 5
),
products AS (SELECT DISTINCT AGENCY_ID, PROD_ABBR FROM rows),
sums AS (SELECT AGENCY_ID, PROD_ABBR, year, sum(net) AS s FROM rows GROUP BY 1, 2, 3)
SELECT p.AGENCY_ID, p.PROD_ABBR, y.year, CAST(coalesce(s.s, 0) AS DECIMAL(19,2)) AS net_cash_flows
FROM products p JOIN years y ON p.AGENCY_ID = y.AGENCY_ID
LEFT JOIN sums s ON s.AGENCY_ID = p.AGENCY_ID AND s.PROD_ABBR = p.PROD_ABBR AND s.year = y.year
