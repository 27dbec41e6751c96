SELECT * FROM network_mart ORDER BY date DESC, technology NULLS LAST, region NULLS LAST LIMIT 20
