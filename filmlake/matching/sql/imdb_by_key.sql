WITH imdb_rows AS (FROM raw_imdb) SELECT * FROM (${imdb_records})
