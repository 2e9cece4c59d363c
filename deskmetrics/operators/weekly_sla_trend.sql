SELECT created_week, avg(sla_compliance_pct) AS avg_sla_compliance_pct FROM daily
WHERE created_date >= DATE '2024-07-01' - INTERVAL 84 DAY AND created_date < DATE '2024-07-01'
GROUP BY created_week
