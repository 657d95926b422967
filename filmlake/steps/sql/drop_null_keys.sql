SELECT * FROM (
    SELECT row_no, id, regexp_replace(studio, ${outer_space}, '', 'g') AS studio FROM raw_studios
) WHERE id IS NOT NULL AND studio <> ''
