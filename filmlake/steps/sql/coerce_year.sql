SELECT row_no, date, try_cast(trunc(date) AS INT) AS release_year FROM raw_movies
