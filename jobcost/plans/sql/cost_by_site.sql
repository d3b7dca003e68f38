-- uses: _jobs, _card, _est
SELECT site, count(*) AS jobs, count(DISTINCT user) AS users,
       CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS cost,
       CAST(coalesce(sum(CASE WHEN num_gpus > 0 THEN job_cost END), 0) AS DECIMAL(28,2)) AS gpu_cost
FROM est GROUP BY site
