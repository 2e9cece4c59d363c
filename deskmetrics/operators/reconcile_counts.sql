WITH c AS (
  SELECT (SELECT count(*) FROM staged) AS staged_rows,
         (SELECT count(*) FROM incidents) AS incident_rows,
         (SELECT CAST(coalesce(sum(total_incidents), 0) AS BIGINT) FROM daily) AS daily_total,
         (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM incidents WHERE assignment_group IS NOT NULL GROUP BY assignment_group HAVING count(*) >= 5)) AS named_group_rows,
         (SELECT CAST(coalesce(sum(total_assigned_incidents), 0) AS BIGINT) FROM groups) AS groups_total)
SELECT *, staged_rows = incident_rows AND incident_rows = daily_total AND named_group_rows = groups_total AS counts_match FROM c
