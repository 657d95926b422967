WITH film_docs AS (${load_documents_strict}),
     a AS (${doc_yearly_ratings}), b AS (${doc_genre_mood_ratings}),
     c AS (${doc_studio_tier_ratings})
${answer_figures}
