-- uses: _jobs, _card, _est
SELECT site, date, jobs, day_cost,
       CAST(sum(day_cost) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_cost
FROM (SELECT site, make_date(year, month, day) AS date, count(*) AS jobs,
             CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS day_cost
      FROM est WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
      GROUP BY site, make_date(year, month, day))
