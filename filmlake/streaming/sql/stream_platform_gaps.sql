WITH usable AS (SELECT * FROM (${keyed_feed}) WHERE on_time AND rating IS NOT NULL)
SELECT r.update_id AS rt_update_id, i.update_id AS imdb_update_id, match_key, r.seen_at,
       r.rating - i.rating AS gap
FROM usable r JOIN usable i USING (match_key)
WHERE r.platform = 'rt' AND i.platform = 'imdb'
  AND epoch_us(r.seen_at) - epoch_us(i.seen_at) BETWEEN 0 AND 24 * 3600000000
QUALIFY row_number() OVER (PARTITION BY r.update_id ORDER BY i.seen_at DESC, i.update_id DESC) = 1
