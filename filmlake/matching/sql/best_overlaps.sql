-- Reads "mentions", which has a film, a platform and a name.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY platform, name) AS films
    FROM (SELECT DISTINCT * FROM mentions WHERE film IS NOT NULL AND name IS NOT NULL)
),
pairs AS (
    SELECT a.platform, a.name AS external_name, b.name AS base_name, a.films AS name_films,
           count(*) AS shared_films, count(*) / (a.films + b.films - count(*)) AS overlap
    FROM sized a JOIN sized b USING (film)
    WHERE a.platform <> 'base' AND b.platform = 'base'
    GROUP BY a.platform, a.name, b.name, a.films, b.films
)
SELECT * FROM pairs
QUALIFY row_number()
    OVER (PARTITION BY platform, external_name ORDER BY overlap DESC, base_name) = 1
