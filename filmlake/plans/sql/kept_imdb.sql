SELECT * FROM (${first_imdb}) WHERE year BETWEEN 1998 AND 2013
