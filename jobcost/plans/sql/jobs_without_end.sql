WITH r AS (SELECT site, col2 AS job_id, col1,
                  CASE WHEN regexp_full_match(col0, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(col0, '%m/%d/%Y %H:%M:%S') END AS t
           FROM acct_log WHERE col2 IS NOT NULL)
SELECT site, job_id, min(t) FILTER (WHERE col1 = 'S') AS started_at, count(*) FILTER (WHERE col1 = 'S') AS s_records,
       coalesce(bool_or(col1 = 'D'), false) AS deleted
FROM r GROUP BY site, job_id
HAVING count(*) FILTER (WHERE col1 = 'S') > 0 AND count(*) FILTER (WHERE col1 = 'E') = 0
