WITH r AS (SELECT * FROM agency_figures WHERE PROD_LINE IS NOT NULL AND STATE_ABBR IS NOT NULL)
SELECT PROD_LINE, STATE_ABBR, true AS by_line, true AS by_state,
  CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written, CAST(coalesce(sum(PRD_INCRD_LOSSES_AMT), 0) AS DECIMAL(19,2)) AS losses FROM r GROUP BY 1, 2
UNION ALL
SELECT PROD_LINE, NULL, true, false, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)), CAST(coalesce(sum(PRD_INCRD_LOSSES_AMT), 0) AS DECIMAL(19,2)) FROM r GROUP BY 1
UNION ALL
SELECT NULL, STATE_ABBR, false, true, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)), CAST(coalesce(sum(PRD_INCRD_LOSSES_AMT), 0) AS DECIMAL(19,2)) FROM r GROUP BY 2
UNION ALL
SELECT NULL, NULL, false, false, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)), CAST(coalesce(sum(PRD_INCRD_LOSSES_AMT), 0) AS DECIMAL(19,2)) FROM r
