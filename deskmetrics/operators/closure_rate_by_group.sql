SELECT inc_assignment_group, count(*) AS total_tickets,
       count(*) FILTER (WHERE lower(inc_state) = 'closed') AS closed_tickets,
       CASE WHEN (count(*)) > 0 THEN (((count(*) FILTER (WHERE lower(inc_state) = 'closed')) * 20000 + (count(*))) // (2 * (count(*)))) / 100.0::DOUBLE ELSE 0.0 END AS closure_rate_percent
FROM raw GROUP BY inc_assignment_group
