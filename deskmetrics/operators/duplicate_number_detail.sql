SELECT inc_number, count(*) AS row_count, count(DISTINCT export_file) AS distinct_files,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM extract e2 WHERE e2.inc_number IS NOT DISTINCT FROM e.inc_number)) AS exact_copies
FROM extract e GROUP BY inc_number HAVING count(*) > 1
