-- uses: _jobs, _card
WITH o AS (SELECT * FROM card WHERE region = 'nw-east-1' AND spotprice IS NOT NULL AND vcpu IS NOT NULL AND memory IS NOT NULL),
s AS (SELECT CASE WHEN num_gpus > 0 THEN 'gpu' ELSE 'cpu' END AS job_class, num_cpus, mem_gb, count(*) AS job_rows
      FROM jobs WHERE num_gpus IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.job_class, s.num_cpus, s.mem_gb, s.job_rows,
       (SELECT count(*) FROM o WHERE o.vcpu >= s.num_cpus AND o.memory >= s.mem_gb AND (s.job_class = 'cpu' OR o.instancetype LIKE 'p%')) AS offers,
       (SELECT o.instancetype FROM o WHERE o.vcpu >= s.num_cpus AND o.memory >= s.mem_gb AND (s.job_class = 'cpu' OR o.instancetype LIKE 'p%') ORDER BY o.spotprice, o.instancetype LIMIT 1) AS cheapest_instancetype,
       (SELECT o.spotprice FROM o WHERE o.vcpu >= s.num_cpus AND o.memory >= s.mem_gb AND (s.job_class = 'cpu' OR o.instancetype LIKE 'p%') ORDER BY o.spotprice, o.instancetype LIMIT 1) AS cheapest_spotprice
FROM s
