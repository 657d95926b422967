SELECT DISTINCT title, year FROM (${union_all})
