SELECT role, text, fields, number AS value FROM (${delivered_texts}) WHERE role = 'rating'
