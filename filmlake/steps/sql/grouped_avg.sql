SELECT source, year, avg(rating) AS avg_rating FROM (${union_all}) GROUP BY source, year
