${rated_moods}
