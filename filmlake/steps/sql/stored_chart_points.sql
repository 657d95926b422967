WITH a AS (${doc_yearly_ratings}), b AS (${doc_genre_mood_ratings}),
     c AS (${doc_studio_tier_ratings}), figures AS (${answer_figures})
${chart_points}
