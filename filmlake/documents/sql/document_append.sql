WITH new_load AS (${load_documents_strict}),
appended AS (SELECT source_flags FROM film_docs UNION ALL SELECT source_flags FROM new_load)
SELECT 'initial' AS step, ${document_counts} FROM film_docs
UNION ALL SELECT 'append', ${document_counts} FROM appended
UNION ALL SELECT 'append_empty', ${document_counts} FROM appended
UNION ALL SELECT 'replace', ${document_counts} FROM new_load
