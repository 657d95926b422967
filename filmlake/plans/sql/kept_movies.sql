SELECT *, trunc(date)::INT AS release_year FROM (${first_movies}) WHERE date BETWEEN 1998 AND 2013
