SELECT created_during_business_hours, count(*) AS count,
       CASE WHEN ((SELECT count(*) FROM incidents WHERE created_date >= DATE '2024-06-01' AND created_date < DATE '2024-07-01')) > 0 THEN (((count(*)) * 20000 + ((SELECT count(*) FROM incidents WHERE created_date >= DATE '2024-06-01' AND created_date < DATE '2024-07-01'))) // (2 * ((SELECT count(*) FROM incidents WHERE created_date >= DATE '2024-06-01' AND created_date < DATE '2024-07-01')))) / 100.0::DOUBLE ELSE 0.0 END AS pct
FROM incidents WHERE created_date >= DATE '2024-06-01' AND created_date < DATE '2024-07-01' GROUP BY created_during_business_hours
