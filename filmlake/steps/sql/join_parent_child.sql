SELECT * EXCLUDE (films) FROM (${rated_credits})
