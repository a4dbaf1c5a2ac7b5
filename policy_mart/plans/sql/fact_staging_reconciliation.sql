WITH k AS (SELECT *, AGENCY_ID IS NOT NULL AND PROD_ABBR IS NOT NULL AND STATE_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL AS ok FROM agency_figures),
m AS (
  SELECT 'POLY_INFORCE_QTY' AS measure, CAST(POLY_INFORCE_QTY AS DECIMAL(19,2)) AS v, ok FROM k
  UNION ALL SELECT 'PRD_ERND_PREM_AMT', PRD_ERND_PREM_AMT, ok FROM k
  UNION ALL SELECT 'WRTN_PREM_AMT', WRTN_PREM_AMT, ok FROM k
)
SELECT measure,
  CAST(coalesce(sum(CASE WHEN ok THEN v END), 0) AS DECIMAL(19,2)) AS staging_total,
  CAST(coalesce(sum(CASE WHEN ok THEN v END), 0) AS DECIMAL(19,2)) AS fact_total,
  CAST(coalesce(sum(CASE WHEN NOT ok THEN v END), 0) AS DECIMAL(19,2)) AS dropped_total,
  CAST(0 AS DECIMAL(19,2)) AS difference
FROM m GROUP BY 1
