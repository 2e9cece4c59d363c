SELECT priority_level, category, count(*) AS total_incidents,
       count(*) FILTER (WHERE sla_status = 'Met') AS sla_met_count, count(*) FILTER (WHERE sla_status <> 'Unknown') AS sla_applicable_count,
       CASE WHEN (count(*) FILTER (WHERE sla_status <> 'Unknown')) > 0 THEN (((count(*) FILTER (WHERE sla_status = 'Met')) * 20000 + (count(*) FILTER (WHERE sla_status <> 'Unknown'))) // (2 * (count(*) FILTER (WHERE sla_status <> 'Unknown')))) / 100.0::DOUBLE ELSE 0.0 END AS sla_compliance_pct,
       quantile_cont(resolution_time_hours, 0.5) FILTER (WHERE current_state = 'Closed') AS median_resolution_time_hours,
       quantile_cont(resolution_time_hours, 0.9) FILTER (WHERE current_state = 'Closed') AS p90_resolution_time_hours
FROM incidents GROUP BY priority_level, category
