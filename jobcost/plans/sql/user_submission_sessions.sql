-- uses: _jobs
WITH t AS (SELECT site, user, queued_time, count(*) AS n FROM jobs
           WHERE user IS NOT NULL AND queued_time IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT *, CASE WHEN queued_time - lag(queued_time) OVER w > 28800 OR lag(queued_time) OVER w IS NULL THEN 1 ELSE 0 END AS new_s
      FROM t WINDOW w AS (PARTITION BY site, user ORDER BY queued_time)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY site, user ORDER BY queued_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT site, user, min(queued_time) AS session_start, max(queued_time) AS session_end, CAST(sum(n) AS BIGINT) AS jobs
FROM s GROUP BY site, user, sid
