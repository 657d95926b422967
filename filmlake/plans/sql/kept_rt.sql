SELECT * FROM (${first_rt}) WHERE year BETWEEN 1998 AND 2013
