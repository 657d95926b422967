SELECT * FROM (VALUES
    ('movies', ['id', 'name', 'date', 'scaled_rating', NULL, NULL, NULL]),
    ('genres', ['id', NULL, NULL, NULL, 'genre', 'genre_score', NULL]),
    ('studios', ['id', NULL, NULL, NULL, NULL, NULL, 'studio']),
    ('imdb', [NULL, 'name', 'year', 'scaled_score', 'genre', 'genre_score', 'company']),
    ('rt', [NULL, 'movie_title', 'year', 'scaled_audience_rating', 'genre_split', 'genre_score',
            'studio_name'])
) AS by_role (source, declared)
