-- uses: _jobs
WITH r AS (SELECT site, walltime_secs AS secs, row_number() OVER () AS rid, a_exec_host FROM jobs
           WHERE a_exec_host IS NOT NULL AND walltime_secs IS NOT NULL),
e AS (SELECT site, secs, rid, unnest(string_split(a_exec_host, '+')) AS ent FROM r),
s AS (SELECT site, secs, rid, split_part(ent, '/', 1) AS host,
             CASE WHEN instr(split_part(ent, '/', -1), '-') > 0
                  THEN TRY_CAST(split_part(split_part(ent, '/', -1), '-', 2) AS BIGINT) - TRY_CAST(split_part(split_part(ent, '/', -1), '-', 1) AS BIGINT) + 1
                  ELSE 1 END AS slots
      FROM e),
per AS (SELECT site, rid, host, any_value(secs) AS secs, sum(slots) AS slots FROM s GROUP BY site, rid, host)
SELECT site, host, count(*) AS jobs, CAST(coalesce(sum(secs * slots), 0) AS BIGINT) AS slot_seconds
FROM per GROUP BY site, host
