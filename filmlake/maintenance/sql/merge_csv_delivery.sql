WITH all_rows AS (
    SELECT false AS delivered, * FROM (${kept_rows})
    UNION ALL
    SELECT true, source, try_cast(id AS BIGINT), title, try_cast(trunc(year) AS INT), rating,
           genre, genre_score, studio
    FROM (${triaged_records}) WHERE outcome = 'loaded'
),
films AS (
    SELECT delivered, id,
           {'name': max(title), 'release_year': max(year), 'scaled_rating': max(rating),
            'genres': list((genre, genre_score) ORDER BY genre) FILTER (table_name = 'genres'),
            'studios': list(studio ORDER BY studio) FILTER (table_name = 'studios')} AS film
    FROM all_rows WHERE id IS NOT NULL GROUP BY delivered, id
),
merged AS (
    SELECT id, coalesce(d.film, s.film) AS f,
           CASE WHEN d.film IS NULL THEN 'untouched' WHEN s.film IS NULL THEN 'inserted'
                WHEN d.film IS DISTINCT FROM s.film THEN 'updated' ELSE 'unchanged' END AS action
    FROM (FROM films WHERE NOT delivered) s FULL JOIN (FROM films WHERE delivered) d USING (id)
)
SELECT id, f.name, f.release_year, f.scaled_rating, coalesce(len(f.genres), 0) AS genre_rows,
       coalesce(len(f.studios), 0) AS studio_rows, action
FROM merged
