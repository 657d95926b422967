-- Reads "studio_rows".
WITH names AS (
    SELECT id, regexp_replace(studio, ${outer_space}, '', 'g') AS name, min(row_no) AS first_row
    FROM studio_rows WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, list(name ORDER BY first_row) AS studios FROM names WHERE name <> '' GROUP BY id
