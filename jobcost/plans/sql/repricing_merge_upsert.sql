-- uses: _jobs
WITH typed AS (
    SELECT trim(region) AS region, trim(instancetype) AS instancetype, CAST(uploaded_at AS TIMESTAMP) AS uploaded_at,
           CASE WHEN regexp_full_match(trim(discount), '[+-]?[0-9]+') THEN TRY_CAST(trim(discount) AS BIGINT) END AS discount,
           CASE WHEN regexp_full_match(trim(gpu), '[+-]?[0-9]+') THEN TRY_CAST(trim(gpu) AS BIGINT) END AS gpu,
           CASE WHEN regexp_full_match(trim(memory), '[+-]?[0-9]+') THEN TRY_CAST(trim(memory) AS BIGINT) END AS memory,
           CASE WHEN regexp_full_match(trim(ondemandprice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(trim(ondemandprice) AS DECIMAL(38,10)) AS DECIMAL(12,5)) END AS ondemandprice,
           CASE WHEN regexp_full_match(trim(spotprice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(trim(spotprice) AS DECIMAL(38,10)) AS DECIMAL(12,5)) END AS spotprice,
           CASE WHEN regexp_full_match(trim(vcpu), '[+-]?[0-9]+') THEN TRY_CAST(trim(vcpu) AS BIGINT) END AS vcpu
    FROM rate_card),
cards AS (
    SELECT 1 AS run, * FROM typed WHERE uploaded_at < TIMESTAMP '2026-03-31 00:00:00'
    UNION ALL SELECT 2 AS run, * FROM typed),
cur AS (SELECT * FROM cards
        QUALIFY row_number() OVER (PARTITION BY run, region, instancetype
                                   ORDER BY uploaded_at DESC, spotprice ASC NULLS LAST, ondemandprice ASC NULLS LAST,
                                            vcpu ASC NULLS LAST, memory ASC NULLS LAST, gpu ASC NULLS LAST,
                                            discount ASC NULLS LAST) = 1),
o AS (SELECT * FROM cur WHERE region = 'nw-east-1' AND spotprice IS NOT NULL AND vcpu IS NOT NULL AND memory IS NOT NULL),
j AS (SELECT *, row_number() OVER () AS rid FROM jobs),
est AS (
    SELECT o.run, j.rid, j.id, j.site, j.job_id, o.instancetype, o.spotprice,
           CAST(round(o.spotprice * CAST(j.node_ct AS DECIMAL(10,0)) * j.walltime_hrs, 2) AS DECIMAL(18,2)) AS job_cost
    FROM j JOIN o ON o.vcpu >= j.num_cpus AND o.memory >= j.mem_gb AND j.num_gpus IS NOT NULL
                 AND (j.num_gpus = 0 OR o.instancetype LIKE 'p%')
    QUALIFY row_number() OVER (PARTITION BY o.run, j.rid ORDER BY o.spotprice, o.instancetype) = 1),
by_id AS (SELECT * FROM est QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY site, job_id) = 1)
SELECT n.id, n.site, n.job_id, n.instancetype, n.spotprice, n.job_cost,
       (p.id IS NULL OR p.instancetype IS DISTINCT FROM n.instancetype OR p.spotprice IS DISTINCT FROM n.spotprice
        OR p.job_cost IS DISTINCT FROM n.job_cost) AS updated
FROM by_id n LEFT JOIN by_id p ON p.run = 1 AND p.id = n.id
WHERE n.run = 2
