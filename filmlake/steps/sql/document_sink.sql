SELECT ${document_counts} FROM film_docs
