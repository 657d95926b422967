WITH mentions AS (
    SELECT letterboxd_id AS film, 'base' AS platform, unnest(studios) AS name FROM film_docs
    UNION ALL SELECT letterboxd_id, 'imdb', source_metadata.imdb_movies_company FROM film_docs
    UNION ALL SELECT letterboxd_id, 'rt', source_metadata.rotten_tomatoes_studio_name FROM film_docs
)
SELECT * RENAME (base_name AS studio) FROM (${best_overlaps})
