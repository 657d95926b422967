SELECT studio, count(DISTINCT id) AS films FROM (${unnest_array}) GROUP BY studio
