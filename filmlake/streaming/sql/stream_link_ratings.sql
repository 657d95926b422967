WITH films AS (
    WITH titled AS (SELECT *, name AS raw_title, date AS raw_year FROM (${kept_movies}))
    SELECT match_key, count(*) AS films, min(id) AS lowest_id,
           arg_min(scaled_rating, id) AS base_rating
    FROM (${with_match_key}) GROUP BY match_key
)
SELECT update_id, platform, rating, match_key, coalesce(films, 0) AS candidates, lowest_id AS id,
       base_rating
FROM (${keyed_feed}) LEFT JOIN films USING (match_key)
