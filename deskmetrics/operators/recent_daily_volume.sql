SELECT created_date, total_incidents, sla_compliance_pct FROM daily ORDER BY created_date DESC
