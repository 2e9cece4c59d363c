SELECT assignment_group, total_assigned_incidents, avg_resolution_time_hours, sla_compliance_pct
FROM groups
ORDER BY sla_compliance_pct DESC, total_assigned_incidents DESC, assignment_group
