SELECT category, count(*) AS count FROM incidents WHERE created_date >= DATE '2024-06-01' AND created_date < DATE '2024-07-01'
GROUP BY category ORDER BY count DESC, category
