-- uses: _jobs
SELECT site, job_id, id, walltime_secs, cpu_time, walltime_hrs, cpu_time_hrs FROM jobs
