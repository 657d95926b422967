WITH figures AS (${document_figures})
${chart_points}
