SELECT year, count(*) AS films FROM (${exact_matches}) GROUP BY year
