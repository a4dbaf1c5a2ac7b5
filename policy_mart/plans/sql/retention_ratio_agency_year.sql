WITH t AS (
  SELECT AGENCY_ID, STAT_PROFILE_DATE_YEAR,
    CAST(coalesce(sum(CASE WHEN PREV_POLY_INFORCE_QTY IS NOT NULL THEN RETENTION_POLY_QTY END), 0) AS BIGINT) AS retained,
    CAST(coalesce(sum(CASE WHEN RETENTION_POLY_QTY IS NOT NULL THEN PREV_POLY_INFORCE_QTY END), 0) AS BIGINT) AS prior
  FROM agency_figures WHERE STAT_PROFILE_DATE_YEAR IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN prior <> 0 THEN CAST(retained AS DOUBLE) / CAST(prior AS DOUBLE) END AS retention_ratio FROM t
