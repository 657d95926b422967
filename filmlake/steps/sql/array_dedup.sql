SELECT doc_id,
       list_filter(genres.letterboxd, lambda g,
           i: list_position(genres.letterboxd, g) = i) AS genres,
       list_filter(studios, lambda s, i: list_position(studios, s) = i) AS studios
FROM film_docs
