WITH versions AS (
    WITH titled AS (
        SELECT id, version, name AS raw_title, date AS raw_year, scaled_rating, valid_from, valid_to
        FROM (${movie_history})
        UNION ALL
        SELECT id, 0, name, date, scaled_rating, NULL,
               (SELECT min(changed_at) FROM movie_changes c WHERE c.id = m.id)
        FROM (${kept_movies}) m
    )
    ${with_match_key}
)
SELECT update_id, platform, u.match_key, seen_at, rating,
       count(id) OVER (PARTITION BY update_id) AS candidates,
       id, version, scaled_rating AS base_rating, rating - scaled_rating AS gap
FROM (${keyed_feed}) u
LEFT JOIN versions v
    ON v.match_key = u.match_key
    AND coalesce(valid_from <= seen_at, true) AND coalesce(seen_at < valid_to, true)
WHERE seen_at IS NOT NULL AND rating IS NOT NULL AND u.match_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY id) = 1
