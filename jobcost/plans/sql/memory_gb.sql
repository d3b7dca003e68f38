-- uses: _jobs
SELECT site, job_id, id, mem_raw, mem_gb FROM jobs
