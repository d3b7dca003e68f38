-- uses: _jobs
WITH j AS (SELECT site, start_time, end_time, num_cores FROM jobs
           WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND num_cores IS NOT NULL AND end_time > start_time),
h AS (SELECT site, start_time, end_time, num_cores,
             unnest(range(CAST(floor(start_time / 3600) * 3600 AS BIGINT), CAST(floor((end_time - 1) / 3600) * 3600 AS BIGINT) + 1, 3600)) AS h
      FROM j)
SELECT site, CAST(to_timestamp(h) AT TIME ZONE 'UTC' AS TIMESTAMP) AS hour_start, count(*) AS jobs,
       CAST(sum(num_cores * (least(end_time, h + 3600) - greatest(start_time, h))) AS BIGINT) AS core_seconds,
       CAST(sum(num_cores * (least(end_time, h + 3600) - greatest(start_time, h))) AS DOUBLE) / 3600 AS avg_cores
FROM h GROUP BY site, h
