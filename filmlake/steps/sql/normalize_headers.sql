SELECT DISTINCT source, header, [nullif(n, '') FOR n IN names] AS names FROM (${parsed_records})
