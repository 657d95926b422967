WITH winners AS (
    SELECT * FROM movie_changes
    WHERE id IS NOT NULL AND changed_at IS NOT NULL
      AND (deleted OR (name IS NOT NULL AND NOT isnan(date) AND NOT isnan(scaled_rating)))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, name, release_year, scaled_rating, NULL::BIGINT AS change_id
FROM (${kept_movies}) ANTI JOIN winners USING (id)
UNION ALL
SELECT id, name, trunc(date)::INT, scaled_rating, change_id
FROM winners WHERE NOT deleted AND date BETWEEN 1998 AND 2013
