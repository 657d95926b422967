SELECT letterboxd_id, match_key, source_flags.* FROM (${load_documents_lenient})
