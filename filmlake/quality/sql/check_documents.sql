WITH titled AS (
    SELECT doc_id, match_key AS stored_key, title AS raw_title, release_year AS raw_year
    FROM film_docs
)
SELECT doc_id, 'flag_mismatch' AS problem FROM film_docs
WHERE source_flags.has_letterboxd IS DISTINCT FROM (ratings.letterboxd IS NOT NULL)
   OR source_flags.has_imdb_movies IS DISTINCT FROM (ratings.imdb_movies IS NOT NULL)
   OR source_flags.has_rotten_tomatoes IS DISTINCT FROM (ratings.rotten_tomatoes IS NOT NULL)
UNION ALL SELECT doc_id, 'stale_key' FROM (${with_match_key})
WHERE stored_key IS DISTINCT FROM match_key
UNION ALL SELECT doc_id, 'stale_category' FROM film_docs
WHERE genre_summary.category IS DISTINCT FROM
      CASE sign(list_sum([g.genre_score FOR g IN genres.letterboxd]))
           WHEN 1 THEN 'emotionally_positive' WHEN -1 THEN 'fear_based' ELSE 'neutral' END
UNION ALL SELECT doc_id, 'bad_studios' FROM film_docs
WHERE studios IS NULL OR list_unique(studios) < len(studios)
UNION ALL SELECT doc_id, 'repeated_id' FROM film_docs
WHERE letterboxd_id IS NOT NULL
QUALIFY doc_id > min(doc_id) OVER (PARTITION BY letterboxd_id)
