WITH credits AS (
    SELECT regexp_replace(studio, ${outer_space}, '', 'g') AS name, id, min(row_no) AS first_row
    FROM raw_studios WHERE id IS NOT NULL GROUP BY ALL
)
SELECT name AS studio, count(*) AS films, if(films >= 20, 'major', 'small') AS studio_group,
       list(first_row ORDER BY first_row)[20] AS promoted_row_no
FROM credits WHERE name <> '' GROUP BY name
