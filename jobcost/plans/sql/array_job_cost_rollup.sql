-- uses: _jobs, _card, _est
WITH a AS (
  SELECT site, job_id, CAST(node_ct AS DECIMAL(10,0)) * walltime_hrs AS hours, 0 AS priced, NULL AS job_cost FROM jobs
  UNION ALL SELECT site, job_id, NULL, 1, job_cost FROM est)
SELECT site, regexp_replace(job_id, '^([^\[\]]+)\[([0-9]+)\](\..*)$', '\1[]\3') AS array_id,
       count(DISTINCT job_id) AS tasks, count(*) - CAST(sum(priced) AS BIGINT) AS job_rows, CAST(sum(priced) AS BIGINT) AS priced_rows,
       CAST(coalesce(sum(hours), 0) AS DECIMAL(28,3)) AS node_hours, CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS cost
FROM a WHERE regexp_full_match(job_id, '([^\[\]]+)\[([0-9]+)\](\..*)')
GROUP BY 1, 2
