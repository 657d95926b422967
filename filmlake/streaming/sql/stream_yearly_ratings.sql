SELECT release_year, count(*) AS films, avg(scaled_rating) AS avg_rating,
       count(change_id) AS changed_films
FROM (${merge_movie_changes})
GROUP BY release_year
