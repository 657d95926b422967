-- Reads "movie_rows", "genre_rows", "studio_rows", "imdb_rows" and "rt_rows".
WITH base AS (
    WITH titled AS (SELECT id, scaled_rating, name AS raw_title, date AS raw_year FROM movie_rows)
    SELECT *, true AS present FROM (${with_match_key})
),
i AS (${imdb_records}), r AS (${rt_records}), g AS (${genre_lists}), s AS (${studio_lists}),
b AS (
    SELECT * FROM base
    UNION ALL BY NAME
    (SELECT match_key FROM i UNION SELECT match_key FROM r EXCEPT SELECT match_key FROM base)
)
SELECT b.id AS letterboxd_id,
       if(b.present, b.trimmed_title, coalesce(i.title, r.title)) AS title,
       if(b.present, b.whole_year, coalesce(i.release_year, r.release_year)) AS release_year,
       b.match_key,
       {'letterboxd': if(b.present, {'scaled_rating': if(isnan(b.scaled_rating), NULL,
           b.scaled_rating)}, NULL),
        'imdb_movies': if(i.match_key IS NULL, NULL, {'scaled_score': i.scaled_score}),
        'rotten_tomatoes':
            if(r.match_key IS NULL, NULL, {'scaled_audience_rating': r.scaled_audience_rating})
       } AS ratings,
       {'letterboxd': coalesce(g.genres, []),
        'imdb_movies': if(i.genre IS NULL, NULL, {'name': i.genre, 'genre_score': i.genre_score}),
        'rotten_tomatoes': coalesce(r.genres, [])
       } AS genres,
       {'avg_genre_score': g.avg_genre_score, 'category': coalesce(g.category, 'neutral')}
           AS genre_summary,
       coalesce(s.studios, []) AS studios,
       {'imdb_movies_company': i.company, 'rotten_tomatoes_studio_name': r.studio_name}
           AS source_metadata,
       {'has_letterboxd': b.present IS NOT NULL, 'has_imdb_movies': i.match_key IS NOT NULL,
        'has_rotten_tomatoes': r.match_key IS NOT NULL} AS source_flags
FROM b
LEFT JOIN i ON i.match_key = b.match_key
LEFT JOIN r ON r.match_key = b.match_key
LEFT JOIN g ON g.id = b.id
LEFT JOIN s ON s.id = b.id
