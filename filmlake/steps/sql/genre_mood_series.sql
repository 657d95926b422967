SELECT label, series, value FROM (${stored_chart_points}) WHERE chart = 'b'
