WITH titles AS (SELECT * FROM (${keyed_titles}) WHERE match_key IS NOT NULL),
base AS (FROM titles WHERE source = 'movies'),
near AS (
    SELECT e.source, e.match_key, b.id, e.whole_year::BIGINT - b.whole_year AS gap
    FROM (FROM titles ANTI JOIN base USING (match_key)) e JOIN base b USING (normalized_title)
    WHERE b.id IS NOT NULL AND abs(gap) <= 2
)
SELECT source, match_key, first(id ORDER BY abs(gap), gap DESC, id) AS id,
       first(gap ORDER BY abs(gap), gap DESC)::INT AS year_gap, count(DISTINCT id) AS candidates
FROM near GROUP BY source, match_key
