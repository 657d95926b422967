${exact_matches}
