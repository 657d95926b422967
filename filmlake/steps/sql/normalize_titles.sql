SELECT DISTINCT raw_title AS title, normalized_title FROM (${keyed_titles})
