SELECT doc_id, letterboxd_id, nullif(title, '') AS title, release_year, ${flat_ratings},
       nullif(array_to_string(studios, '|'), '') AS studios
FROM film_docs
