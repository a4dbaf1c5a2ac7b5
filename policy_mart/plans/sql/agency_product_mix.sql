WITH t AS (
  SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR,
    CAST(coalesce(sum(CASE WHEN PROD_LINE = 'CL' THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS cl_written,
    CAST(coalesce(sum(CASE WHEN PROD_LINE = 'PL' THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS pl_written,
    CAST(coalesce(sum(CASE WHEN PROD_LINE IS NULL OR PROD_LINE NOT IN ('CL', 'PL') THEN WRTN_PREM_AMT END), 0) AS DECIMAL(19,2)) AS other_written
  FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(cl_written + pl_written + other_written AS DECIMAL(19,2)) AS total,
  CASE WHEN cl_written + pl_written + other_written <> 0 THEN CAST(cl_written AS DOUBLE) / CAST(cl_written + pl_written + other_written AS DOUBLE) END AS cl_share
FROM t
