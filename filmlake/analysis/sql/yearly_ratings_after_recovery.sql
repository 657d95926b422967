WITH movies AS (${kept_movies}), imdb AS (${kept_imdb}), rt AS (${kept_rt})
SELECT * FROM (
    WITH raw_movies AS (FROM movies), raw_imdb AS (FROM imdb), raw_rt AS (FROM rt),
    records AS (
        SELECT 'imdb' AS source, match_key, scaled_score AS rating FROM (${imdb_by_key})
        UNION ALL SELECT 'rt', match_key, scaled_audience_rating FROM (${rt_by_key})
    ),
    links AS (
        SELECT id, unnest(['imdb', 'rt']) AS source, match_key, false AS recovered
        FROM (${keyed_titles}) WHERE id IS NOT NULL
        UNION ALL SELECT id, source, match_key, true FROM (${link_near_years})
        WHERE candidates = 1 AND abs(year_gap) = 1
        UNION ALL SELECT id, source, match_key, true FROM (${link_fuzzy_titles})
        WHERE candidates = 1 AND distance = 1
          AND regexp_extract_all(split_part(match_key, '_', 1), '[0-9]+|\b[ivx]+\b')
            = regexp_extract_all(split_part(base_key, '_', 1), '[0-9]+|\b[ivx]+\b')
    ),
    best AS (
        SELECT * FROM links JOIN records USING (source, match_key)
        QUALIFY row_number() OVER (PARTITION BY id, source ORDER BY recovered, match_key) = 1
    )
    SELECT release_year AS year_interval, count(*) AS films,
           count(*) FILTER (i.recovered OR r.recovered) AS recovered_films,
           avg(i.rating) AS avg_imdb_rating, avg(scaled_rating) AS avg_letterboxd_rating,
           avg(r.rating) AS avg_rotten_rating
    FROM movies m
    JOIN best i ON i.id = m.id AND i.source = 'imdb'
    JOIN best r ON r.id = m.id AND r.source = 'rt'
    GROUP BY release_year
)
