SELECT assignment_group, total_assigned_incidents, avg_resolution_time_hours, sla_compliance_pct
FROM groups
ORDER BY total_assigned_incidents DESC, assignment_group
LIMIT 10
