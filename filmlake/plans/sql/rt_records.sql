-- Reads "rt_rows".
WITH titled AS (SELECT *, movie_title AS raw_title, year AS raw_year FROM rt_rows),
keyed AS (SELECT * FROM (${with_match_key}) WHERE match_key IS NOT NULL),
records AS (
    SELECT match_key, nullif(regexp_replace(genre_split, ${outer_space}, '', 'g'), '') AS name,
           try_cast(trunc(genre_score) AS INT) AS score, min(row_no) AS first_row
    FROM keyed WHERE genre_split IS NOT NULL GROUP BY ALL
),
lists AS (
    SELECT match_key, list({'name': name, 'genre_score': score} ORDER BY first_row) AS genres
    FROM records GROUP BY match_key
)
SELECT match_key, trimmed_title AS title, whole_year AS release_year,
       if(isnan(scaled_audience_rating), NULL, scaled_audience_rating) AS scaled_audience_rating,
       nullif(regexp_replace(studio_name, ${outer_space}, '', 'g'), '') AS studio_name,
       coalesce(genres, []) AS genres
FROM keyed LEFT JOIN lists USING (match_key)
QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY row_no) = 1
