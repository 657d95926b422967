WITH studio_rows AS (FROM raw_studios) SELECT * FROM (${studio_lists})
