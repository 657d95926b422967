SELECT *, count(*) AS documents
FROM (
    SELECT 'lenient' AS mode, release_year, source_flags.* FROM (${load_documents_lenient})
    UNION ALL SELECT 'strict', release_year, source_flags.* FROM (${load_documents_strict})
)
GROUP BY ALL
