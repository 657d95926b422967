SELECT doc_id, len(genres.letterboxd)::INT AS genres, len(studios)::INT AS studios FROM film_docs
