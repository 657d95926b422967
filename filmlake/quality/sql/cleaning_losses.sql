SELECT source, verdict, count(*) AS row_count,
       avg(rating) FILTER (rating BETWEEN 0 AND 1) AS avg_rating,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (${clean_sources}) JOIN (${keyed_titles}) USING (source, row_no)
GROUP BY source, verdict
