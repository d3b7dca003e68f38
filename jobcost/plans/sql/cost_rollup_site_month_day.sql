-- uses: _jobs, _card, _est
SELECT CAST(4 - (grouping(site) + grouping(year) + grouping(month) + grouping(day)) AS INTEGER) AS level,
       site, year, month, day, count(*) AS jobs, CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS cost
FROM est GROUP BY ROLLUP (site, year, month, day)
