SELECT * FROM (${full_outer_merge})
ANTI JOIN (SELECT match_key FROM (${keyed_titles}) WHERE source = 'movies') USING (match_key)
