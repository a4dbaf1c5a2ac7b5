WITH numbered AS (SELECT *, row_number() OVER () - 1 AS pos FROM agency_figures)
SELECT CAST(min(pos) AS BIGINT) AS "index", PROD_ABBR, PROD_LINE
FROM numbered
GROUP BY PROD_ABBR, PROD_LINE
