SELECT row_no, source, file_name, outcome FROM (${triaged_records})
