SELECT source, year, coalesce(stddev_samp(rating), 0) AS rating_variability
FROM (${union_all}) GROUP BY source, year
