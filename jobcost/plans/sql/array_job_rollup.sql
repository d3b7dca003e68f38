-- uses: _jobs
SELECT site, regexp_replace(job_id, '^([^\[\]]+)\[([0-9]+)\](\..*)$', '\1[]\3') AS array_id,
       count(DISTINCT job_id) AS tasks, count(*) AS job_rows,
       CAST(coalesce(sum(CASE WHEN node_ct IS NOT NULL THEN CAST(node_ct AS DECIMAL(10,0)) * walltime_hrs END), 0) AS DECIMAL(28,3)) AS node_hours,
       count(*) FILTER (WHERE exit_status IS NOT NULL AND exit_status <> 0) AS failed
FROM jobs WHERE regexp_full_match(job_id, '([^\[\]]+)\[([0-9]+)\](\..*)')
GROUP BY 1, 2
