SELECT id, genre_score, genre, min(row_no) AS row_no FROM raw_genres GROUP BY id, genre_score, genre
