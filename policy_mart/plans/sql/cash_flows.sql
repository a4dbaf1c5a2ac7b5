WITH rows AS (
  SELECT AGENCY_ID, PROD_ABBR, STAT_PROFILE_DATE_YEAR AS y, PRD_ERND_PREM_AMT - PRD_INCRD_LOSSES_AMT AS net
  FROM agency_figures
  WHERE AGENCY_ID = 4242 AND PROD_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL
)
SELECT AGENCY_ID, PROD_ABBR,
       CAST(coalesce(sum(CASE WHEN y = 2013 THEN net END), 0) AS DECIMAL(19,2)) AS "2013",
       CAST(coalesce(sum(CASE WHEN y = 2014 THEN net END), 0) AS DECIMAL(19,2)) AS "2014",
       CAST(coalesce(sum(CASE WHEN y = 2015 THEN net END), 0) AS DECIMAL(19,2)) AS "2015",
       CAST(coalesce(sum(CASE WHEN y = 2016 THEN net END), 0) AS DECIMAL(19,2)) AS "2016",
       CAST(coalesce(sum(CASE WHEN y = 2017 THEN net END), 0) AS DECIMAL(19,2)) AS "2017"
FROM rows GROUP BY 1, 2 ORDER BY PROD_ABBR
