WITH h AS (SELECT resolution_time_hours AS v FROM incidents WHERE created_date >= DATE '2024-06-01' AND created_date < DATE '2024-07-01' AND resolution_time_hours IS NOT NULL),
     e AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 25.0 AS w FROM h),
     bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 26) t(i)),
     placed AS (
        SELECT CASE WHEN e.w = 0 THEN 1
                    WHEN h.v = e.hi THEN 25
                    ELSE (SELECT min(b.bin) FROM bins b WHERE h.v < e.lo + b.bin * e.w) END AS bin
        FROM h, e)
SELECT p.bin, e.lo + (p.bin - 1) * e.w AS low, e.lo + p.bin * e.w AS high, count(*) AS count
FROM placed p, e GROUP BY p.bin, e.lo, e.w
