SELECT 'staging' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM agency_figures
UNION ALL
SELECT 'revenue_fact', count(*) FROM (
  SELECT DISTINCT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR FROM agency_figures
  WHERE AGENCY_ID IS NOT NULL AND PROD_ABBR IS NOT NULL AND STATE_ABBR IS NOT NULL AND STAT_PROFILE_DATE_YEAR IS NOT NULL)
UNION ALL
SELECT 'agency_dim', count(*) FROM (
  SELECT DISTINCT AGENCY_ID, PRIMARY_AGENCY_ID, VENDOR, ACTIVE_PRODUCERS, AGENCY_APPOINTMENT_YEAR, VENDOR_IND FROM agency_figures)
UNION ALL
SELECT 'product_dim', count(*) FROM (SELECT DISTINCT PROD_ABBR, PROD_LINE FROM agency_figures)
