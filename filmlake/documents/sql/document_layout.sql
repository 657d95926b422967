SELECT lookup, doc_id, letterboxd_id, title, release_year
FROM (
    SELECT 'by_id' AS lookup, * FROM film_docs
    WHERE letterboxd_id = (SELECT max(letterboxd_id) FROM film_docs)
    UNION ALL SELECT 'by_key', * FROM film_docs
    WHERE match_key = (SELECT min(match_key) FROM film_docs)
    UNION ALL SELECT 'by_year', * FROM film_docs WHERE release_year = 2005
    UNION ALL SELECT 'by_category', * FROM film_docs WHERE genre_summary.category = 'fear_based'
    UNION ALL SELECT 'by_flags', * FROM film_docs
    WHERE NOT source_flags.has_letterboxd AND source_flags.has_imdb_movies
      AND source_flags.has_rotten_tomatoes
)
