SELECT letterboxd_id AS id, match_key, ratings.imdb_movies.scaled_score,
       ratings.rotten_tomatoes.scaled_audience_rating
FROM (${load_documents_lenient}) WHERE source_flags.has_letterboxd
