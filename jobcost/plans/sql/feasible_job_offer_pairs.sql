-- uses: _jobs, _card
WITH j AS (SELECT *, row_number() OVER () AS rid FROM jobs),
o AS (SELECT * FROM card WHERE region = 'nw-east-1' AND spotprice IS NOT NULL AND vcpu IS NOT NULL AND memory IS NOT NULL)
SELECT j.site, j.id, j.job_id, o.instancetype, o.spotprice,
       CAST(row_number() OVER (PARTITION BY j.rid ORDER BY o.spotprice, o.instancetype) AS INTEGER) AS rank
FROM j JOIN o ON o.vcpu >= j.num_cpus AND o.memory >= j.mem_gb AND j.num_gpus IS NOT NULL
             AND (j.num_gpus = 0 OR o.instancetype LIKE 'p%')
