SELECT * EXCLUDE (row_no) FROM (${kept_rt})
