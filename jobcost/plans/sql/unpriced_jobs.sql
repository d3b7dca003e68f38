-- uses: _jobs, _card
WITH o AS (SELECT * FROM card WHERE region = 'nw-east-1' AND spotprice IS NOT NULL AND vcpu IS NOT NULL AND memory IS NOT NULL)
SELECT site, id, job_id, num_cpus, num_gpus, mem_gb,
       CASE WHEN num_gpus IS NULL THEN 'no_request' WHEN num_cpus IS NULL OR mem_gb IS NULL THEN 'no_size' ELSE 'no_fit' END AS reason
FROM jobs j
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.vcpu >= j.num_cpus AND o.memory >= j.mem_gb AND j.num_gpus IS NOT NULL
                                    AND (j.num_gpus = 0 OR o.instancetype LIKE 'p%'))
