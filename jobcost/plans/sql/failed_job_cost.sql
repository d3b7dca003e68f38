-- uses: _jobs, _card, _est
SELECT *, CASE WHEN cost <> 0 THEN CAST(failed_cost AS DOUBLE) / CAST(cost AS DOUBLE) END AS failed_share
FROM (SELECT site, user, count(*) AS jobs,
             count(*) FILTER (WHERE exit_status IS NOT NULL AND exit_status <> 0) AS failed_jobs,
             CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS cost,
             CAST(coalesce(sum(job_cost) FILTER (WHERE exit_status IS NOT NULL AND exit_status <> 0), 0) AS DECIMAL(28,2)) AS failed_cost
      FROM est GROUP BY site, user)
