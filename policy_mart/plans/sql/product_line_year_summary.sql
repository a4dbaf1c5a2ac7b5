SELECT PROD_LINE, STAT_PROFILE_DATE_YEAR, count(DISTINCT PROD_ABBR) AS n_products, count(DISTINCT AGENCY_ID) AS n_agencies,
  CAST(coalesce(sum(POLY_INFORCE_QTY), 0) AS BIGINT) AS policies,
  CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written,
  CAST(coalesce(sum(PRD_ERND_PREM_AMT), 0) AS DECIMAL(19,2)) AS earned,
  CAST(coalesce(sum(PRD_INCRD_LOSSES_AMT), 0) AS DECIMAL(19,2)) AS losses
FROM agency_figures WHERE PROD_LINE IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2
