SELECT id, genre_category FROM (${rated_moods})
