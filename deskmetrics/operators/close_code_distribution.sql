SELECT close_code, count(*) AS count FROM incidents WHERE created_date >= DATE '2024-06-01' AND created_date < DATE '2024-07-01' AND current_state = 'Closed'
GROUP BY close_code ORDER BY count DESC, close_code
