SELECT studio, doc_id, list_position(studios, studio) AS position, letterboxd_id, title,
       release_year
FROM (SELECT *, unnest(list_distinct(studios)) AS studio FROM film_docs)
