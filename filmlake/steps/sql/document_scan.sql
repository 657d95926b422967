SELECT * FROM film_docs
