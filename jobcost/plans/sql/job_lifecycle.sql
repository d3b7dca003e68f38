WITH r AS (SELECT site, col2 AS job_id, col1,
                  CASE WHEN regexp_full_match(col0, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(col0, '%m/%d/%Y %H:%M:%S') END AS t
           FROM acct_log WHERE col2 IS NOT NULL)
SELECT site, job_id,
       min(t) FILTER (WHERE col1 = 'Q') AS queued_at, min(t) FILTER (WHERE col1 = 'S') AS started_at,
       min(t) FILTER (WHERE col1 = 'E') AS ended_at, min(t) FILTER (WHERE col1 = 'D') AS deleted_at,
       count(*) AS records,
       CASE WHEN bool_or(col1 = 'D') THEN 'deleted' WHEN bool_or(col1 = 'E') THEN 'ended'
            WHEN bool_or(col1 = 'S') THEN 'running' WHEN bool_or(col1 = 'Q') THEN 'queued' ELSE 'other' END AS outcome
FROM r GROUP BY site, job_id
