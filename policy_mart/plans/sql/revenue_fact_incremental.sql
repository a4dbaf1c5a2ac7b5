WITH d AS (SELECT DISTINCT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR, delivered_at, delivery_id FROM agency_figures),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR ORDER BY delivered_at DESC, delivery_id DESC) AS r FROM d) WHERE r = 1),
s AS (SELECT f.* FROM agency_figures f JOIN l
  ON f.AGENCY_ID = l.AGENCY_ID AND f.PROD_ABBR = l.PROD_ABBR AND f.STATE_ABBR = l.STATE_ABBR AND f.STAT_PROFILE_DATE_YEAR = l.STAT_PROFILE_DATE_YEAR
 AND f.delivered_at = l.delivered_at AND f.delivery_id = l.delivery_id)
SELECT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR,
       CAST(coalesce(sum(POLY_INFORCE_QTY), 0) AS DECIMAL(19,2)) AS POLY_INFORCE_QTY,
       CAST(coalesce(sum(PRD_ERND_PREM_AMT), 0) AS DECIMAL(19,2)) AS PRD_ERND_PREM_AMT,
       CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS WRTN_PREM_AMT
FROM s GROUP BY 1, 2, 3, 4
