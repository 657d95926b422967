WITH lists AS (
    SELECT doc_id, 'letterboxd' AS platform, genres.letterboxd AS records FROM film_docs
    UNION ALL SELECT doc_id, 'imdb_movies', [genres.imdb_movies] FROM film_docs
    UNION ALL SELECT doc_id, 'rotten_tomatoes', genres.rotten_tomatoes FROM film_docs
)
SELECT doc_id, platform, position::INT AS position, entry.name AS genre, entry.genre_score
FROM (SELECT *, unnest(records) AS entry, generate_subscripts(records, 1) AS position FROM lists)
WHERE entry IS NOT NULL
