SELECT caller_id, count(DISTINCT incident_number) AS distinct_tickets, count(*) AS total_rows,
       CASE WHEN ((SELECT count(DISTINCT incident_number) FROM staged)) > 0 THEN (((count(DISTINCT incident_number)) * 20000 + ((SELECT count(DISTINCT incident_number) FROM staged))) // (2 * ((SELECT count(DISTINCT incident_number) FROM staged)))) / 100.0::DOUBLE ELSE 0.0 END AS share_pct
FROM staged WHERE caller_id IS NOT NULL GROUP BY caller_id HAVING count(DISTINCT incident_number) >= 5
