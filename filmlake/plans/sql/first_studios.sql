SELECT * FROM raw_studios
WHERE id IS NOT NULL AND studio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, studio ORDER BY row_no) = 1
