SELECT *, count(*) AS copies FROM agency_figures GROUP BY ALL HAVING count(*) >= 2
