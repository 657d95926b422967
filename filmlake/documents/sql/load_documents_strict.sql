WITH movie_rows AS (${kept_movies}), genre_rows AS (${kept_genres}),
     studio_rows AS (${kept_studios}), imdb_rows AS (${kept_imdb}), rt_rows AS (${kept_rt})
SELECT * FROM (${linked_documents})
