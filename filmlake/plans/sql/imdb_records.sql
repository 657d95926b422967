-- Reads "imdb_rows".
WITH titled AS (
    SELECT *, name AS raw_title, year AS raw_year,
           nullif(regexp_replace(genre, ${outer_space}, '', 'g'), '') AS genre_name
    FROM imdb_rows
)
SELECT match_key, trimmed_title AS title, whole_year AS release_year,
       if(isnan(scaled_score), NULL, scaled_score) AS scaled_score, genre_name AS genre,
       if(genre_name IS NULL, NULL, try_cast(trunc(genre_score) AS INT)) AS genre_score,
       nullif(regexp_replace(company, ${outer_space}, '', 'g'), '') AS company
FROM (${with_match_key})
WHERE match_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY row_no DESC) = 1
