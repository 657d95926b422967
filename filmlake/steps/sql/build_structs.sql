SELECT letterboxd_id, match_key, ratings FROM (${load_documents_lenient})
