WITH r AS (SELECT *,
             CASE WHEN regexp_full_match(elapsed, '([0-9]+-)?[0-9]+:[0-9]{2}:[0-9]{2}') THEN
               CAST((CASE WHEN instr(elapsed, '-') > 0 THEN CAST(split_part(elapsed, '-', 1) AS BIGINT) ELSE 0 END) * 86400
                 + CAST(list_reverse(string_split(CASE WHEN instr(elapsed, '-') > 0 THEN split_part(elapsed, '-', 2) ELSE elapsed END, ':'))[1] AS BIGINT)
                 + CAST(list_reverse(string_split(CASE WHEN instr(elapsed, '-') > 0 THEN split_part(elapsed, '-', 2) ELSE elapsed END, ':'))[2] AS BIGINT) * 60
                 + CAST(list_reverse(string_split(CASE WHEN instr(elapsed, '-') > 0 THEN split_part(elapsed, '-', 2) ELSE elapsed END, ':'))[3] AS BIGINT) * 3600 AS BIGINT) END AS secs
           FROM slurm_acct)
SELECT site, jobid, state, reasons FROM (
  SELECT site, jobid, state, list_filter([
      CASE WHEN secs IS NULL THEN 'bad_elapsed' END,
      CASE WHEN elapsedraw IS NULL THEN 'no_elapsedraw' END,
      CASE WHEN secs IS NOT NULL AND elapsedraw IS NOT NULL AND secs <> elapsedraw THEN 'elapsed_mismatch' END,
      CASE WHEN instr(jobid, '.') = 0 AND (user IS NULL OR user = '') THEN 'no_user' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM r)
WHERE len(reasons) > 0
