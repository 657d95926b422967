SELECT source, row_no, trimmed_title AS title, normalized_title, whole_year AS year, match_key
FROM (${keyed_titles})
