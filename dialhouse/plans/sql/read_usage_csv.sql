SELECT * FROM delivered_usage
