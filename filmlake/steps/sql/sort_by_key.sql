SELECT release_year, count(*) AS documents FROM film_docs
GROUP BY release_year ORDER BY release_year NULLS FIRST
