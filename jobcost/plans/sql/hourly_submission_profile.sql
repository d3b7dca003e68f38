-- uses: _jobs
SELECT site, CAST(isodow(to_timestamp(queued_time) AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(to_timestamp(queued_time) AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS jobs, count(DISTINCT user) AS users
FROM jobs WHERE queued_time IS NOT NULL GROUP BY 1, 2, 3
