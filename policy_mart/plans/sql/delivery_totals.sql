SELECT delivery_id, count(*) AS n_rows, count(DISTINCT AGENCY_ID) AS n_agencies,
  CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written,
  CAST(coalesce(sum(PRD_ERND_PREM_AMT), 0) AS DECIMAL(19,2)) AS earned,
  CAST(coalesce(sum(PRD_INCRD_LOSSES_AMT), 0) AS DECIMAL(19,2)) AS losses
FROM agency_figures GROUP BY 1
