WITH r AS (SELECT DISTINCT AGENCY_ID, PROD_ABBR, STAT_PROFILE_DATE_YEAR AS y FROM agency_figures WHERE PROD_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL),
s AS (SELECT AGENCY_ID, PROD_ABBR, min(y) AS lo, max(y) AS hi FROM r GROUP BY 1, 2),
c AS (SELECT AGENCY_ID, PROD_ABBR, CAST(unnest(range(lo + 1, hi)) AS INTEGER) AS missing_year FROM s WHERE hi - lo > 1)
SELECT c.* FROM c LEFT JOIN r ON r.AGENCY_ID = c.AGENCY_ID AND r.PROD_ABBR = c.PROD_ABBR AND r.y = c.missing_year WHERE r.y IS NULL
