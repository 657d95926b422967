SELECT doc_id, letterboxd_id, match_key, title,
       if(isnan(ratings.letterboxd.scaled_rating), NULL,
           ratings.letterboxd.scaled_rating) AS letterboxd_rating,
       count(*) OVER film AS copies
FROM film_docs
WINDOW film AS (PARTITION BY coalesce('id ' || letterboxd_id, 'key ' || match_key,
    'doc ' || doc_id))
QUALIFY doc_id = max(doc_id) OVER film
