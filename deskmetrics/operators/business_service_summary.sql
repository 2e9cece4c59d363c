SELECT business_service, count(*) AS total_incidents, count(DISTINCT incident_number) AS distinct_tickets,
       count(*) FILTER (WHERE current_state = 'Closed') AS incidents_closed, avg(resolution_time_hours) FILTER (WHERE current_state = 'Closed') AS avg_resolution_time_hours,
       CASE WHEN (count(*) FILTER (WHERE sla_status <> 'Unknown')) > 0 THEN (((count(*) FILTER (WHERE sla_status = 'Met')) * 20000 + (count(*) FILTER (WHERE sla_status <> 'Unknown'))) // (2 * (count(*) FILTER (WHERE sla_status <> 'Unknown')))) / 100.0::DOUBLE ELSE 0.0 END AS sla_compliance_pct
FROM incidents GROUP BY business_service
