SELECT studio, doc_id >> 12 AS page,
       list({'doc_id': doc_id, 'id': id, 'scaled_rating': scaled_rating} ORDER BY doc_id) AS credits
FROM (${unnest_array}) GROUP BY studio, page
