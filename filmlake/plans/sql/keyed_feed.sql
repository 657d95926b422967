WITH titled AS (
    SELECT DISTINCT update_id, platform, title AS raw_title, year AS raw_year,
           if(isnan(rating), NULL, rating) AS rating, seen_at, logged_at,
           epoch_us(logged_at) - epoch_us(seen_at) BETWEEN 0 AND 48 * 3600000000 AS on_time
    FROM rating_feed
)
${with_match_key}
