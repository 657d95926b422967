SELECT studio, id >> 12 AS page, list_sort(list(DISTINCT id)) AS ids
FROM (${unnest_array}) WHERE id IS NOT NULL GROUP BY studio, page
