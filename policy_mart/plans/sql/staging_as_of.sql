WITH d AS (SELECT DISTINCT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR, delivered_at, delivery_id FROM agency_figures WHERE delivered_at <= TIMESTAMPTZ '2012-06-30 00:00:00+00'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR ORDER BY delivered_at DESC, delivery_id DESC) AS r FROM d) WHERE r = 1)
SELECT f.* FROM agency_figures f JOIN l
  ON f.AGENCY_ID IS NOT DISTINCT FROM l.AGENCY_ID AND f.PROD_ABBR IS NOT DISTINCT FROM l.PROD_ABBR
 AND f.STATE_ABBR IS NOT DISTINCT FROM l.STATE_ABBR AND f.STAT_PROFILE_DATE_YEAR IS NOT DISTINCT FROM l.STAT_PROFILE_DATE_YEAR
 AND f.delivered_at = l.delivered_at AND f.delivery_id = l.delivery_id
