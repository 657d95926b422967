WITH movie_rows AS (SELECT *, release_year AS date FROM (${merge_movie_changes})),
     genre_rows AS (${kept_genres}), studio_rows AS (${kept_studios}),
     imdb_rows AS (${kept_imdb}), rt_rows AS (${kept_rt})
SELECT letterboxd_id, title, release_year, match_key, studios, genre_summary.category,
       ${flat_ratings}
FROM (${linked_documents})
