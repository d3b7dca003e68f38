-- Estimate rows (job columns without attrs) in region nw-east-1: each job row on its cheapest
-- fitting offer, ties to the smallest instancetype.
WITH j AS (SELECT *, row_number() OVER () AS rid FROM jobs),
o AS (SELECT * FROM card WHERE region = 'nw-east-1' AND spotprice IS NOT NULL AND vcpu IS NOT NULL AND memory IS NOT NULL)
SELECT j.* EXCLUDE (rid, node_request, req_nodes, mem_raw, a_req_wall, a_exec_host, a_depend), o.discount, o.gpu, o.instancetype, o.memory, o.ondemandprice, o.spotprice, o.vcpu,
       CAST(round(o.spotprice * CAST(j.node_ct AS DECIMAL(10,0)) * j.walltime_hrs, 2) AS DECIMAL(18,2)) AS job_cost,
       'nw-east-1' AS region
FROM j JOIN o ON o.vcpu >= j.num_cpus AND o.memory >= j.mem_gb
             AND j.num_gpus IS NOT NULL AND (j.num_gpus = 0 OR o.instancetype LIKE 'p%')
QUALIFY row_number() OVER (PARTITION BY j.rid ORDER BY o.spotprice, o.instancetype) = 1
