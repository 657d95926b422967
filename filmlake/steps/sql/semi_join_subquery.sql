SELECT * EXCLUDE (films) FROM (${rated_credits}) WHERE films >= 20
