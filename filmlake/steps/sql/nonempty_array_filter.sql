SELECT doc_id, studios FROM film_docs WHERE len(studios) > 0
