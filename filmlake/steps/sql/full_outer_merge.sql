SELECT match_key, coalesce(i.title, r.title) AS title,
       coalesce(i.release_year, r.release_year) AS release_year, scaled_score,
       scaled_audience_rating
FROM (${imdb_by_key}) i FULL JOIN (${rt_by_key}) r USING (match_key)
