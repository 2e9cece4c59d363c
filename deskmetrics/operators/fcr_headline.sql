SELECT avg(fcr_rate_pct) AS avg_fcr_rate_pct FROM daily WHERE created_date >= DATE '2024-06-01' AND created_date < DATE '2024-07-01'
