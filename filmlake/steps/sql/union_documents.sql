SELECT letterboxd_id, title, release_year, match_key FROM (${load_documents_lenient})
