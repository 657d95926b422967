WITH films AS (${kept_movies}), film_genres AS (${kept_genres}), docs AS (
    SELECT letterboxd_id AS id, * FROM (${load_documents_strict}) WHERE letterboxd_id IS NOT NULL
), in_tables AS (
    SELECT id, 'film' AS aspect, name AS label, release_year::DOUBLE AS value FROM films
    UNION ALL SELECT id, 'genre', genre, genre_score FROM film_genres
    UNION ALL SELECT id, 'studio', studio, NULL FROM (${kept_studios})
    UNION ALL SELECT id, 'mood', coalesce(genre_category, 'neutral'), NULL
    FROM films LEFT JOIN (${rated_moods}) USING (id)
    UNION ALL SELECT id, 'rating', 'letterboxd', scaled_rating FROM films
    UNION ALL SELECT id, 'rating', 'imdb', scaled_score
    FROM films JOIN (${kept_imdb}) AS imdb ON imdb.name = films.name AND year = release_year
    UNION ALL SELECT id, 'rating', 'rotten_tomatoes', scaled_audience_rating
    FROM films JOIN (${kept_rt}) ON movie_title = name AND year = release_year
), in_documents AS (
    SELECT id, 'film' AS aspect, title AS label, release_year::DOUBLE AS value FROM docs
    UNION ALL SELECT id, 'genre', own.name, own.genre_score
    FROM (SELECT id, unnest(genres.letterboxd) AS own FROM docs)
    UNION ALL SELECT id, 'studio', unnest(studios), NULL FROM docs
    UNION ALL SELECT id, 'mood', genre_summary.category, NULL FROM docs
    UNION ALL SELECT * FROM (
        SELECT id, 'rating', unnest(['letterboxd', 'imdb', 'rotten_tomatoes']),
               unnest([ratings.letterboxd.scaled_rating, ratings.imdb_movies.scaled_score,
                       ratings.rotten_tomatoes.scaled_audience_rating]) AS rating
        FROM docs
    ) WHERE rating IS NOT NULL
)
SELECT *, 'tables' AS only_in FROM (FROM in_tables EXCEPT FROM in_documents)
UNION ALL SELECT *, 'documents' FROM (FROM in_documents EXCEPT FROM in_tables)
