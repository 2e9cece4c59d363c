SELECT * FROM daily ORDER BY created_date DESC
