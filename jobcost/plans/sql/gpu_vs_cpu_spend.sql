-- uses: _jobs, _card, _est
SELECT site, job_class, jobs, cost,
       CASE WHEN sum(cost) OVER (PARTITION BY site) <> 0 THEN CAST(cost AS DOUBLE) / CAST(sum(cost) OVER (PARTITION BY site) AS DOUBLE) END AS share
FROM (SELECT site, CASE WHEN num_gpus > 0 THEN 'gpu' ELSE 'cpu' END AS job_class, count(*) AS jobs,
             CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS cost
      FROM est GROUP BY 1, 2)
