WITH agencies AS (
    SELECT DISTINCT AGENCY_ID, PRIMARY_AGENCY_ID, VENDOR, ACTIVE_PRODUCERS, AGENCY_APPOINTMENT_YEAR, VENDOR_IND FROM agency_figures
), products AS (
    SELECT DISTINCT PROD_ABBR, PROD_LINE FROM agency_figures
), receivable AS (
    SELECT AGENCY_ID, PROD_ABBR, STATE_ABBR, STAT_PROFILE_DATE_YEAR,
           CAST(coalesce(sum(POLY_INFORCE_QTY), 0) AS DECIMAL(19,2)) AS POLY_INFORCE_QTY,
           CAST(coalesce(sum(PRD_ERND_PREM_AMT), 0) AS DECIMAL(19,2)) AS PRD_ERND_PREM_AMT,
           CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS WRTN_PREM_AMT
    FROM agency_figures
    WHERE AGENCY_ID IS NOT NULL AND PROD_ABBR IS NOT NULL AND STATE_ABBR = 'OH' AND STAT_PROFILE_DATE_YEAR IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT extract, AGENCY_ID, PRIMARY_AGENCY_ID, VENDOR, ACTIVE_PRODUCERS, AGENCY_APPOINTMENT_YEAR, VENDOR_IND, PROD_ABBR, PROD_LINE,
       STATE_ABBR, STAT_PROFILE_DATE_YEAR, POLY_INFORCE_QTY, PRD_ERND_PREM_AMT, WRTN_PREM_AMT
FROM (
    SELECT 'agencies' AS extract, * FROM agencies
    UNION ALL BY NAME SELECT 'products' AS extract, * FROM products
    UNION ALL BY NAME SELECT 'accounts-receivable' AS extract, * FROM receivable
)
