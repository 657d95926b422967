SELECT * FROM (${count_distinct}) ORDER BY films DESC, studio LIMIT 50
