SELECT doc_id, title, release_year FROM film_docs
WHERE release_year BETWEEN 1998 AND 2013 AND source_flags.has_letterboxd
  AND source_flags.has_imdb_movies AND source_flags.has_rotten_tomatoes
