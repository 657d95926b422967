WITH cells AS (
    SELECT 'movies' AS source, MAP {'name': name} AS texts,
           MAP {'id': id, 'date': date, 'scaled_rating': scaled_rating} AS numbers
    FROM raw_movies
    UNION ALL SELECT 'genres', MAP {'genre': genre}, MAP {'id': id, 'genre_score': genre_score}
    FROM raw_genres
    UNION ALL SELECT 'studios', MAP {'studio': studio}, MAP {'id': id} FROM raw_studios
    UNION ALL SELECT 'imdb', MAP {'name': name, 'genre': genre, 'company': company},
           MAP {'genre_score': genre_score, 'scaled_score': scaled_score, 'year': year}
    FROM raw_imdb
    UNION ALL SELECT 'rt',
           MAP {'movie_title': movie_title, 'genre_split': genre_split, 'studio_name': studio_name},
           MAP {'year': year, 'genre_score': genre_score,
                'scaled_audience_rating': scaled_audience_rating}
    FROM raw_rt
),
names AS (SELECT source, unnest(list_distinct(declared)) AS name FROM (${declared_columns}))
SELECT n.source, name AS column_name, count(c.source) AS row_count,
       count(c.source) FILTER (texts[name] IS NULL AND isnan(numbers[name]) IS NOT FALSE)
           AS missing,
       count(*) FILTER (strlen(texts[name]) > if(n.source = 'imdb' AND name = 'genre', 100, 200))
           AS too_long,
       max(strlen(texts[name]))::INT AS max_bytes,
       too_long + if(n.source || '.' || name IN ('imdb.genre', 'rt.genre_split'), 0, missing)
           AS violations
FROM names n LEFT JOIN cells c ON c.source = n.source
GROUP BY n.source, name
