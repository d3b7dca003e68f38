-- uses: _jobs
SELECT site, group_name, year, month, count(*) AS jobs,
       CAST(coalesce(sum(CASE WHEN num_cores IS NOT NULL THEN CAST(num_cores AS DECIMAL(20,0)) * walltime_hrs END), 0) AS DECIMAL(38,3)) AS core_hours,
       CAST(sum(cpu_time_hrs) AS DECIMAL(28,3)) AS cpu_hours
FROM jobs GROUP BY site, group_name, year, month
