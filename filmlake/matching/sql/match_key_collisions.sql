SELECT source, match_key, count(*) AS row_count, count(DISTINCT raw_title) AS spellings,
       count(DISTINCT id) AS film_ids, min(rating) AS min_rating, max(rating) AS max_rating
FROM (${keyed_titles})
WHERE match_key IS NOT NULL
GROUP BY source, match_key
HAVING spellings > 1 OR film_ids > 1
