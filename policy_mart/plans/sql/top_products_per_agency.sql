WITH t AS (
  SELECT AGENCY_ID, PROD_ABBR, CAST(coalesce(sum(WRTN_PREM_AMT), 0) AS DECIMAL(19,2)) AS WRTN_PREM_AMT
  FROM agency_figures WHERE PROD_ABBR IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY AGENCY_ID ORDER BY WRTN_PREM_AMT DESC, PROD_ABBR) AS INTEGER) AS position FROM t
)
SELECT AGENCY_ID, position, PROD_ABBR, WRTN_PREM_AMT FROM r WHERE position <= 3
