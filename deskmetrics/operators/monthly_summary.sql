SELECT CASE WHEN inc_sys_created_on IS NULL THEN NULL ELSE strftime(inc_sys_created_on, '%Y-%m') END AS ticket_month,
       count(*) AS total_tickets,
       round(avg(resolution_time_hours), 2) AS avg_resolution_time_hours,
       CASE WHEN (count(*)) > 0 THEN (((count(*) FILTER (WHERE lower(inc_state) = 'closed')) * 20000 + (count(*))) // (2 * (count(*)))) / 100.0::DOUBLE ELSE 0.0 END AS closure_rate_percent
FROM raw GROUP BY 1 ORDER BY 1 NULLS FIRST
