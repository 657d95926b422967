WITH mentions AS (
    SELECT letterboxd_id AS film, genre AS name,
           CASE platform WHEN 'letterboxd' THEN 'base' WHEN 'imdb_movies' THEN 'imdb' ELSE 'rt' END
               AS platform
    FROM (${unnest_document_genres}) JOIN film_docs USING (doc_id)
)
SELECT * RENAME (base_name AS genre) FROM (${best_overlaps})
