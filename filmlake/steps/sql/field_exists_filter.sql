SELECT doc_id, title, letterboxd_rating FROM (SELECT *, ${flat_ratings} FROM film_docs)
WHERE source_flags.has_letterboxd AND ratings.letterboxd IS NOT NULL
