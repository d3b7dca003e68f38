-- uses: _jobs
WITH r AS (
  SELECT site, user, walltime_secs AS used,
         CASE WHEN a_req_wall IS NULL OR a_req_wall = '' THEN 0
              WHEN regexp_full_match(a_req_wall, '([0-9]+-)?[0-9]+(\.[0-9]+)?(:[0-9]+(\.[0-9]+)?)*') THEN
                CAST(trunc(
                  (CASE WHEN instr(a_req_wall, '-') > 0 THEN CAST(split_part(a_req_wall, '-', 1) AS DECIMAL(15,0)) ELSE 0 END) * 86400
                  + coalesce(TRY_CAST(list_reverse(string_split(CASE WHEN instr(a_req_wall, '-') > 0 THEN split_part(a_req_wall, '-', 2) ELSE a_req_wall END, ':'))[1] AS DECIMAL(24,9)), 0)
                  + coalesce(TRY_CAST(list_reverse(string_split(CASE WHEN instr(a_req_wall, '-') > 0 THEN split_part(a_req_wall, '-', 2) ELSE a_req_wall END, ':'))[2] AS DECIMAL(24,9)), 0) * 60
                  + coalesce(TRY_CAST(list_reverse(string_split(CASE WHEN instr(a_req_wall, '-') > 0 THEN split_part(a_req_wall, '-', 2) ELSE a_req_wall END, ':'))[3] AS DECIMAL(24,9)), 0) * 3600
                ) AS BIGINT) END AS requested
  FROM jobs)
SELECT site, user, count(*) AS jobs, avg(CAST(used AS DOUBLE) / CAST(requested AS DOUBLE)) AS avg_ratio,
       count(*) FILTER (WHERE used > requested) AS over_limit
FROM r WHERE requested > 0 GROUP BY site, user
