SELECT doc_id, round_even(list_sum(scores) * 10000 / list_count(scores),
       0) / 10000 AS avg_genre_score,
       CASE sign(list_sum(scores)) WHEN 1 THEN 'emotionally_positive' WHEN -1 THEN 'fear_based'
            ELSE 'neutral' END AS category
FROM (SELECT doc_id, [g.genre_score FOR g IN genres.letterboxd] AS scores FROM film_docs)
