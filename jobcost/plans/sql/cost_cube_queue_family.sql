-- uses: _jobs, _card, _est
SELECT queue, family, grouping(queue) = 1 AS queue_total, grouping(family) = 1 AS family_total,
       count(*) AS jobs, CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS cost
FROM (SELECT queue, split_part(instancetype, '.', 1) AS family, job_cost FROM est)
GROUP BY CUBE (queue, family)
