SELECT * FROM (
    SELECT 'movies' AS table_name, id, name AS value FROM (${kept_movies})
    UNION ALL SELECT 'genres', id, genre FROM (${kept_genres})
    UNION ALL SELECT 'studios', id, studio FROM (${kept_studios})
) ANTI JOIN (SELECT id FROM movie_changes WHERE deleted) USING (id)
