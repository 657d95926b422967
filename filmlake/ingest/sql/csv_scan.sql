SELECT row_no, source, malformed, texts[1] AS id, texts[2] AS title, texts[3] AS year,
       texts[4] AS rating, texts[5] AS genre, texts[6] AS genre_score, texts[7] AS studio
FROM (${parsed_records})
