SELECT * FROM network_mart
