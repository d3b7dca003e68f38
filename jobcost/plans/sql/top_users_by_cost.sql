-- uses: _jobs, _card, _est
SELECT site, CAST(rank AS INTEGER) AS rank, user, cost, jobs FROM (
  SELECT site, user, cost, jobs, row_number() OVER (PARTITION BY site ORDER BY cost DESC, jobs DESC, user ASC) AS rank
  FROM (SELECT site, user, CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS cost, count(*) AS jobs
        FROM est WHERE user IS NOT NULL GROUP BY site, user))
WHERE rank <= 10
