SELECT doc_id, title, genre_summary.category FROM film_docs
WHERE source_flags.has_letterboxd
  AND genre_summary.category IN ('emotionally_positive', 'fear_based')
