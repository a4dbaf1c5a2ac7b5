WITH f AS (
  SELECT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR,
    coalesce(sum(POLY_INFORCE_QTY), 0) AS q, coalesce(sum(PRD_ERND_PREM_AMT), 0) AS e, coalesce(sum(WRTN_PREM_AMT), 0) AS w
  FROM agency_figures WHERE AGENCY_ID IS NOT NULL AND PROD_ABBR IS NOT NULL AND STATE_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR, 'product_too_long' AS violation FROM f WHERE length(PROD_ABBR) > 40
UNION ALL SELECT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR, 'state_too_long' FROM f WHERE length(STATE_ABBR) > 2
UNION ALL SELECT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR, 'amount_overflow' FROM f
  WHERE abs(q) >= 1e17 OR abs(e) >= 1e17 OR abs(w) >= 1e17
