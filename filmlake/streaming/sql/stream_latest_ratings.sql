SELECT platform, match_key, update_id, rating, seen_at,
       min(seen_at) OVER (PARTITION BY platform, match_key) AS first_seen_at
FROM (${keyed_feed})
WHERE seen_at IS NOT NULL AND rating IS NOT NULL AND match_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY platform, match_key
  ORDER BY seen_at DESC, update_id DESC) = 1
