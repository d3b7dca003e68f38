WITH r AS (SELECT site, user, ncpus,
                  coalesce(elapsedraw,
                    CASE WHEN regexp_full_match(elapsed, '([0-9]+-)?[0-9]+:[0-9]{2}:[0-9]{2}') THEN
                      CAST((CASE WHEN instr(elapsed, '-') > 0 THEN CAST(split_part(elapsed, '-', 1) AS BIGINT) ELSE 0 END) * 86400
                        + CAST(list_reverse(string_split(CASE WHEN instr(elapsed, '-') > 0 THEN split_part(elapsed, '-', 2) ELSE elapsed END, ':'))[1] AS BIGINT)
                        + CAST(list_reverse(string_split(CASE WHEN instr(elapsed, '-') > 0 THEN split_part(elapsed, '-', 2) ELSE elapsed END, ':'))[2] AS BIGINT) * 60
                        + CAST(list_reverse(string_split(CASE WHEN instr(elapsed, '-') > 0 THEN split_part(elapsed, '-', 2) ELSE elapsed END, ':'))[3] AS BIGINT) * 3600 AS BIGINT) END) AS secs
           FROM slurm_acct
           WHERE instr(jobid, '.') = 0 AND NOT (state LIKE 'PENDING%' OR state LIKE 'RUNNING%' OR state LIKE 'SUSPENDED%' OR state LIKE 'REQUEUED%'))
SELECT site, user, count(*) AS jobs, CAST(sum(ncpus * secs) AS BIGINT) AS core_secs,
       CAST(CAST(((sum(ncpus * secs)) * 5 + 9) // 18 AS DECIMAL(18,0)) * 0.001 AS DECIMAL(12,3)) AS core_hours
FROM r GROUP BY site, user
