WITH docs AS (
    SELECT * FROM film_docs WHERE doc_id IN (SELECT doc_id FROM (${compact_documents}))
), films AS (
    SELECT * FROM docs WHERE letterboxd_id IS NOT NULL
), offers AS (
    SELECT 'movies' AS table_name, doc_id, 1 AS position, letterboxd_id AS id, title,
           release_year AS year, ratings.letterboxd.scaled_rating AS rating,
           NULL::VARCHAR AS genre, NULL::DOUBLE AS genre_score, NULL::VARCHAR AS studio
    FROM films
    UNION ALL
    SELECT 'genres', doc_id, place, letterboxd_id, NULL, NULL, NULL, own.name, own.genre_score, NULL
    FROM (SELECT doc_id, letterboxd_id, unnest(genres.letterboxd) AS own,
                 generate_subscripts(genres.letterboxd, 1) AS place FROM films)
    UNION ALL
    SELECT 'studios', doc_id, generate_subscripts(studios, 1), letterboxd_id,
           NULL, NULL, NULL, NULL, NULL, unnest(studios)
    FROM films
    UNION ALL
    SELECT 'imdb', doc_id, 1, NULL, title, release_year, ratings.imdb_movies.scaled_score,
           genres.imdb_movies.name, genres.imdb_movies.genre_score,
           source_metadata.imdb_movies_company
    FROM docs WHERE ratings.imdb_movies IS NOT NULL
    UNION ALL
    SELECT 'rt', doc_id, 1, NULL, title, release_year,
           ratings.rotten_tomatoes.scaled_audience_rating, genres.rotten_tomatoes[1].name,
           genres.rotten_tomatoes[1].genre_score, source_metadata.rotten_tomatoes_studio_name
    FROM docs WHERE ratings.rotten_tomatoes IS NOT NULL
), screened AS (
    SELECT *, CASE
        WHEN table_name IN ('movies', 'imdb', 'rt')
                 AND (title IS NULL OR year IS NULL OR rating IS NULL OR isnan(rating))
          OR table_name = 'genres' AND genre IS NULL
          OR table_name IN ('genres', 'imdb', 'rt') AND genre_score IS NULL
          OR table_name IN ('studios', 'imdb', 'rt') AND studio IS NULL THEN 'incomplete'
        WHEN strlen(title) > 200 OR strlen(studio) > 200
          OR strlen(genre) > if(table_name = 'imdb', 100, 200) THEN 'too_long'
    END AS own_fault
    FROM offers
), placed AS (
    SELECT *, coalesce(own_fault, CASE
        WHEN table_name IN ('genres', 'studios') AND id NOT IN (
            SELECT id FROM screened WHERE table_name = 'movies' AND own_fault IS NULL
        ) THEN 'orphan'
    END) AS fault
    FROM screened
)
SELECT table_name, doc_id, position::INT AS position,
       coalesce(fault, if(row_number() OVER same_key = 1, 'loaded', 'duplicate')) AS outcome,
       id, title, year, rating, genre, genre_score, studio
FROM placed
WINDOW same_key AS (
    PARTITION BY table_name, fault, coalesce(id, year), CASE table_name
        WHEN 'movies' THEN '' WHEN 'genres' THEN genre WHEN 'studios' THEN studio ELSE title END
    ORDER BY doc_id, position
)
