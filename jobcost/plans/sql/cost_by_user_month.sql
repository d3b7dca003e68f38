-- uses: _jobs, _card, _est
SELECT site, user, year, month, count(*) AS jobs,
       CAST(coalesce(sum(CASE WHEN node_ct IS NOT NULL THEN CAST(node_ct AS DECIMAL(10,0)) * walltime_hrs END), 0) AS DECIMAL(28,3)) AS node_hours,
       CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS cost
FROM est GROUP BY site, user, year, month
