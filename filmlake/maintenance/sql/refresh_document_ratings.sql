WITH newest AS (
    SELECT match_key, max(rating) FILTER (platform = 'imdb') AS imdb,
           max(rating) FILTER (platform = 'rt') AS rt
    FROM (${stream_latest_ratings}) WHERE platform IN ('imdb', 'rt') GROUP BY match_key
)
SELECT letterboxd_id, coalesce(d.match_key, n.match_key) AS match_key,
       ratings.letterboxd.scaled_rating AS letterboxd_rating,
       coalesce(imdb, ratings.imdb_movies.scaled_score) AS imdb_rating,
       coalesce(rt, ratings.rotten_tomatoes.scaled_audience_rating) AS rt_rating,
       (imdb IS NOT NULL OR source_flags.has_imdb_movies) IS TRUE AS has_imdb_movies,
       (rt IS NOT NULL OR source_flags.has_rotten_tomatoes) IS TRUE AS has_rotten_tomatoes,
       CASE WHEN n.match_key IS NULL THEN 'untouched' WHEN d.match_key IS NULL THEN 'inserted'
            ELSE 'refreshed' END AS action
FROM (${load_documents_lenient}) d FULL JOIN newest n ON n.match_key = d.match_key
