WITH t AS (
  SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR, count(DISTINCT PROD_ABBR) AS n_products,
    CAST(coalesce(sum(POLY_INFORCE_QTY), 0) AS BIGINT) AS policies,
    CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS written,
    CAST(coalesce(sum(PRD_ERND_PREM_AMT), 0) AS DECIMAL(19,2)) AS earned,
    CAST(coalesce(sum(PRD_INCRD_LOSSES_AMT), 0) AS DECIMAL(19,2)) AS losses,
    sum(CASE WHEN PREV_POLY_INFORCE_QTY IS NOT NULL THEN RETENTION_POLY_QTY END) AS ret,
    sum(CASE WHEN RETENTION_POLY_QTY IS NOT NULL THEN PREV_POLY_INFORCE_QTY END) AS pri
  FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2
)
SELECT c.AGENCY_ID, c.STAT_PROFILE_DATE_YEAR, c.n_products, c.policies, c.written, c.earned, c.losses,
  CASE WHEN c.earned > 0 THEN CAST(c.losses AS DOUBLE) / CAST(c.earned AS DOUBLE) END AS loss_ratio,
  CASE WHEN c.pri <> 0 THEN CAST(c.ret AS DOUBLE) / CAST(c.pri AS DOUBLE) END AS retention_ratio,
  CASE WHEN p.written > 0 THEN CAST(c.written AS DOUBLE) / CAST(p.written AS DOUBLE) - 1 END AS growth
FROM t c LEFT JOIN t p ON p.AGENCY_ID = c.AGENCY_ID AND p.STAT_PROFILE_DATE_YEAR = c.STAT_PROFILE_DATE_YEAR - 1
