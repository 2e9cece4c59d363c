SELECT created_date, total_incidents, incidents_closed, sla_met_count, sla_applicable_count FROM daily
