WITH r AS (SELECT site, ncpus, split_part(state, ' ', 1) AS state_class,
                  coalesce(elapsedraw,
                    CASE WHEN regexp_full_match(elapsed, '([0-9]+-)?[0-9]+:[0-9]{2}:[0-9]{2}') THEN
                      CAST((CASE WHEN instr(elapsed, '-') > 0 THEN CAST(split_part(elapsed, '-', 1) AS BIGINT) ELSE 0 END) * 86400
                        + CAST(list_reverse(string_split(CASE WHEN instr(elapsed, '-') > 0 THEN split_part(elapsed, '-', 2) ELSE elapsed END, ':'))[1] AS BIGINT)
                        + CAST(list_reverse(string_split(CASE WHEN instr(elapsed, '-') > 0 THEN split_part(elapsed, '-', 2) ELSE elapsed END, ':'))[2] AS BIGINT) * 60
                        + CAST(list_reverse(string_split(CASE WHEN instr(elapsed, '-') > 0 THEN split_part(elapsed, '-', 2) ELSE elapsed END, ':'))[3] AS BIGINT) * 3600 AS BIGINT) END) AS secs
           FROM slurm_acct WHERE instr(jobid, '.') = 0)
SELECT site, state_class, count(*) AS jobs, CAST(sum(secs) AS BIGINT) AS elapsed_secs, CAST(sum(ncpus * secs) AS BIGINT) AS core_secs
FROM r GROUP BY site, state_class
