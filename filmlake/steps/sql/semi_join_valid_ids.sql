${kept_genres}
