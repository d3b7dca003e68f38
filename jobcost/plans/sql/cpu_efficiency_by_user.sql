-- uses: _jobs
SELECT site, user, count(*) AS jobs, CAST(sum(cpu_time) AS BIGINT) AS cpu_secs,
       CAST(sum(walltime_secs * num_cores) AS BIGINT) AS core_secs,
       CAST(sum(cpu_time) AS DOUBLE) / CAST(sum(walltime_secs * num_cores) AS DOUBLE) AS efficiency
FROM jobs WHERE walltime_secs > 0 AND num_cores > 0 AND cpu_time IS NOT NULL GROUP BY site, user
