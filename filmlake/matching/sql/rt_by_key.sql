WITH rt_rows AS (FROM raw_rt) SELECT * FROM (${rt_records})
