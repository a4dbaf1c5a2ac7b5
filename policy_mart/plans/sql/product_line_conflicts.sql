SELECT PROD_ABBR, list_sort(list(DISTINCT PROD_LINE)) AS lines, count(*) AS n_rows
FROM agency_figures WHERE PROD_ABBR IS NOT NULL AND PROD_LINE IS NOT NULL GROUP BY 1 HAVING count(DISTINCT PROD_LINE) >= 2
