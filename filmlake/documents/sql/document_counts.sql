count(*) AS documents,
count(*) FILTER (source_flags.has_letterboxd) AS with_letterboxd,
count(*) FILTER (source_flags.has_imdb_movies) AS with_imdb,
count(*) FILTER (source_flags.has_rotten_tomatoes) AS with_rotten_tomatoes
