WITH p AS (
  SELECT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR, delivery_id, delivered_at,
    coalesce(sum(WRTN_PREM_AMT), 0) AS w, coalesce(sum(PRD_INCRD_LOSSES_AMT), 0) AS l
  FROM agency_figures WHERE AGENCY_ID IS NOT NULL AND PROD_ABBR IS NOT NULL AND STATE_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6
), o AS (
  SELECT *, row_number() OVER (PARTITION BY AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR ORDER BY delivered_at, delivery_id) AS a,
            row_number() OVER (PARTITION BY AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR ORDER BY delivered_at DESC, delivery_id DESC) AS z,
            count(*) OVER (PARTITION BY AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR) AS n
  FROM p
)
SELECT f.AGENCY_ID, f.PROD_ABBR, f.STATE_ABBR, f.STAT_PROFILE_DATE_YEAR, f.n AS n_deliveries,
  CAST(f.w AS DECIMAL(19,2)) AS first_written, CAST(t.w AS DECIMAL(19,2)) AS last_written,
  CAST(f.l AS DECIMAL(19,2)) AS first_losses, CAST(t.l AS DECIMAL(19,2)) AS last_losses,
  CAST(t.w - f.w AS DECIMAL(19,2)) AS written_change
FROM o f JOIN o t ON f.AGENCY_ID = t.AGENCY_ID AND f.PROD_ABBR = t.PROD_ABBR AND f.STATE_ABBR = t.STATE_ABBR AND f.STAT_PROFILE_DATE_YEAR = t.STAT_PROFILE_DATE_YEAR
WHERE f.a = 1 AND t.z = 1 AND f.n >= 2
