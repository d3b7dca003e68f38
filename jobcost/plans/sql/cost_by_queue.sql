-- uses: _jobs, _card, _est
SELECT site, queue, count(*) AS jobs, CAST(coalesce(sum(walltime_hrs), 0) AS DECIMAL(28,3)) AS wall_hours,
       CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS cost
FROM est GROUP BY site, queue
