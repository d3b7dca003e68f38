-- uses: _jobs, _card
WITH j AS (SELECT *, row_number() OVER () AS rid FROM jobs WHERE node_ct IS NOT NULL),
o AS (SELECT * FROM card WHERE spotprice IS NOT NULL AND vcpu IS NOT NULL AND memory IS NOT NULL),
best AS (
  SELECT j.rid, j.site, j.id, j.job_id, o.region, o.instancetype, o.spotprice,
         CAST(round(o.spotprice * CAST(j.node_ct AS DECIMAL(10,0)) * j.walltime_hrs, 2) AS DECIMAL(18,2)) AS job_cost
  FROM j JOIN o ON o.vcpu >= j.num_cpus AND o.memory >= j.mem_gb AND j.num_gpus IS NOT NULL
               AND (j.num_gpus = 0 OR o.instancetype LIKE 'p%')
  QUALIFY row_number() OVER (PARTITION BY j.rid, o.region ORDER BY o.spotprice, o.instancetype) = 1)
SELECT site, id, job_id, count(*) OVER (PARTITION BY rid) AS regions_fitting, region, instancetype, spotprice, job_cost
FROM best
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY job_cost ASC NULLS LAST, spotprice, region, instancetype) = 1
