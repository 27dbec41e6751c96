SELECT * FROM churn_mart ORDER BY year, month LIMIT 12
