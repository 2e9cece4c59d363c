SELECT * FROM groups ORDER BY total_assigned_incidents DESC, assignment_group
