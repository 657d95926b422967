SELECT platform, make_timestamp(epoch_us(seen_at))::DATE AS day, count(*) AS updates,
       count(rating) AS rated, avg(rating) AS avg_rating
FROM (${keyed_feed})
WHERE on_time
GROUP BY ALL
