WITH typed AS (${csv_coerce_values}),
movie_rows AS (
    SELECT id, title AS name, year AS date, rating AS scaled_rating
    FROM typed WHERE source = 'movies'
),
genre_rows AS (FROM typed WHERE source = 'genres'),
studio_rows AS (FROM typed WHERE source = 'studios'),
imdb_rows AS (
    SELECT row_no, title AS name, year, rating AS scaled_score, genre, genre_score,
           studio AS company
    FROM typed WHERE source = 'imdb'
),
rt_rows AS (
    SELECT row_no, title AS movie_title, year, rating AS scaled_audience_rating,
           genre AS genre_split, genre_score, studio AS studio_name
    FROM typed WHERE source = 'rt'
)
SELECT letterboxd_id, title, release_year, match_key, ${flat_ratings},
       genre_summary.category, studios, source_flags.*
FROM (${linked_documents})
