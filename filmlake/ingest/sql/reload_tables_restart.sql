WITH films AS (${first_movies}),
dated AS (
    SELECT 'movies' AS table_name, date AS year, strlen(name) > 200 AS too_long FROM films
    UNION ALL SELECT 'genres', date, strlen(genre) > 200
    FROM (${first_genres}) JOIN films USING (id)
    UNION ALL SELECT 'studios', date, strlen(studio) > 200
    FROM (${first_studios}) JOIN films USING (id)
    UNION ALL SELECT 'imdb', year, greatest(strlen(name), strlen(company), 2 * strlen(genre)) > 200
    FROM (${first_imdb})
    UNION ALL SELECT 'rt', year,
                     greatest(strlen(movie_title), strlen(genre_split), strlen(studio_name)) > 200
    FROM (${first_rt})
),
counts AS (
    SELECT table_name, count(*) FILTER (year BETWEEN 1998 AND 2005) AS rows_1,
           count(*) FILTER (year BETWEEN 1998 AND 2013) AS rows_2,
           count(*) FILTER (year BETWEEN 0 AND 9999) AS rows_3,
           EXISTS (FROM dated WHERE too_long AND year BETWEEN 1998 AND 2005) AS refused_1,
           EXISTS (FROM dated WHERE too_long AND year BETWEEN 1998 AND 2013) AS refused_2,
           EXISTS (FROM dated WHERE too_long AND year BETWEEN 0 AND 9999) AS refused_3
    FROM (${table_names}) LEFT JOIN dated USING (table_name) GROUP BY table_name
),
seen AS (
    SELECT *, if(refused_1, 0, rows_1) AS seen_1, if(refused_2, seen_1, rows_2) AS seen_2,
           if(refused_3, seen_2, rows_3) AS seen_3
    FROM counts
)
SELECT 'run_1' AS moment, table_name, if(refused_1, 'refused', 'loaded') AS status,
       seen_1 AS visible_rows
FROM seen
UNION ALL SELECT 'run_2_stopped', table_name, 'stopped', seen_1 FROM seen
UNION ALL SELECT 'run_2', table_name, if(refused_2, 'refused', 'loaded'), seen_2 FROM seen
UNION ALL SELECT 'run_3', table_name, if(refused_3, 'refused', 'loaded'), seen_3 FROM seen
