SELECT source, year, count(*) AS films, min(rating) AS min_rating,
       quantile_cont(rating, 0.25) AS p25,
       quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS p75,
       max(rating) AS max_rating
FROM (${union_all})
GROUP BY source, year
