SELECT doc_id, letterboxd_id AS id, letterboxd_rating AS scaled_rating, studio
FROM (SELECT *, unnest(studios) AS studio, ${flat_ratings} FROM film_docs)
WHERE source_flags.has_letterboxd AND ratings.letterboxd IS NOT NULL AND studio IS NOT NULL
