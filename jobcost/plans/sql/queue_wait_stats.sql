-- uses: _jobs
SELECT site, queue, count(*) AS jobs, avg(start_time - queued_time) AS avg_wait,
       max(start_time - queued_time) AS max_wait,
       CAST(quantile_disc(start_time - queued_time, 0.95) AS BIGINT) AS p95_wait
FROM jobs WHERE queued_time IS NOT NULL AND start_time IS NOT NULL GROUP BY site, queue
