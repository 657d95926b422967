WITH movie_rows AS (FROM raw_movies), genre_rows AS (FROM raw_genres),
     studio_rows AS (FROM raw_studios), imdb_rows AS (FROM raw_imdb), rt_rows AS (FROM raw_rt)
SELECT * FROM (${linked_documents})
