SELECT created_date, total_incidents FROM daily WHERE created_date >= DATE '2024-06-01' AND created_date < DATE '2024-07-01' ORDER BY created_date
