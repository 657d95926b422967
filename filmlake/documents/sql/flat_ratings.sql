if(isnan(ratings.letterboxd.scaled_rating), NULL,
   ratings.letterboxd.scaled_rating) AS letterboxd_rating,
if(isnan(ratings.imdb_movies.scaled_score), NULL,
   ratings.imdb_movies.scaled_score) AS imdb_rating,
if(isnan(ratings.rotten_tomatoes.scaled_audience_rating), NULL,
   ratings.rotten_tomatoes.scaled_audience_rating) AS rt_rating
