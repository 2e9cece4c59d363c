SELECT assignment_group, created_date, count(*) AS total_incidents, count(*) FILTER (WHERE current_state = 'Closed') AS incidents_closed,
       count(*) FILTER (WHERE sla_status = 'Met') AS sla_met_count, count(*) FILTER (WHERE sla_status <> 'Unknown') AS sla_applicable_count,
       CASE WHEN (count(*) FILTER (WHERE sla_status <> 'Unknown')) > 0 THEN (((count(*) FILTER (WHERE sla_status = 'Met')) * 20000 + (count(*) FILTER (WHERE sla_status <> 'Unknown'))) // (2 * (count(*) FILTER (WHERE sla_status <> 'Unknown')))) / 100.0::DOUBLE ELSE 0.0 END AS sla_compliance_pct,
       CASE WHEN (count(*) FILTER (WHERE current_state = 'Closed')) > 0 THEN (((count(*) FILTER (WHERE current_state = 'Closed' AND fcr_flag = 'FCR')) * 20000 + (count(*) FILTER (WHERE current_state = 'Closed'))) // (2 * (count(*) FILTER (WHERE current_state = 'Closed')))) / 100.0::DOUBLE ELSE 0.0 END AS fcr_rate_pct,
       avg(resolution_time_hours) FILTER (WHERE current_state = 'Closed') AS avg_resolution_time_hours
FROM incidents WHERE assignment_group IS NOT NULL GROUP BY assignment_group, created_date
