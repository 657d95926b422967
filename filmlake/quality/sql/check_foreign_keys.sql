SELECT source, id, count(*) AS orphan_rows, min(row_no) AS first_row_no
FROM (
    SELECT 'genres' AS source, id, row_no FROM raw_genres
    UNION ALL SELECT 'studios', id, row_no FROM raw_studios
) ANTI JOIN raw_movies USING (id)
WHERE id IS NOT NULL
GROUP BY source, id
