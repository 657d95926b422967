WITH titles AS (
    SELECT DISTINCT source, match_key, id, normalized_title, whole_year
    FROM (${keyed_titles}) WHERE match_key IS NOT NULL
),
base AS (FROM titles WHERE source = 'movies'),
near AS (
    SELECT e.source, e.match_key, b.id, b.match_key AS base_key,
           levenshtein(e.normalized_title, b.normalized_title) AS edits
    FROM (FROM titles ANTI JOIN base USING (match_key)) e JOIN base b USING (whole_year)
    WHERE b.id IS NOT NULL AND abs(len(e.normalized_title) - len(b.normalized_title)) <= 2
)
SELECT source, match_key, first(id ORDER BY edits, id) AS id,
       first(base_key ORDER BY edits, id, base_key) AS base_key, min(edits)::INT AS distance,
       count(DISTINCT id) AS candidates
FROM near WHERE edits <= 2 GROUP BY source, match_key
