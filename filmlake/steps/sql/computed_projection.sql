SELECT doc_id, imdb_rating - letterboxd_rating AS imdb_gap, rt_rating - letterboxd_rating AS rt_gap
FROM (${nested_projection})
