SELECT DISTINCT studio, films, if(films >= 20, 'major', 'small') AS studio_group
FROM (${rated_credits})
