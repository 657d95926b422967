SELECT letterboxd_id, title, release_year, ${flat_ratings}
FROM (${load_documents_strict})
WHERE source_flags.has_letterboxd AND source_flags.has_imdb_movies
  AND source_flags.has_rotten_tomatoes
