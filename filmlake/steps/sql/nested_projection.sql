SELECT doc_id, ${flat_ratings} FROM film_docs
