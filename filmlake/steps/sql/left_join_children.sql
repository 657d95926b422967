SELECT letterboxd_id AS id, title, genres.letterboxd AS genres, studios
FROM (${load_documents_lenient}) WHERE source_flags.has_letterboxd
