-- uses: _jobs, _card, _est
SELECT site, year, month, jobs, spot_cost, on_demand_cost, CAST(on_demand_cost - spot_cost AS DECIMAL(28,2)) AS savings
FROM (SELECT site, year, month, count(*) AS jobs,
             CAST(coalesce(sum(job_cost), 0) AS DECIMAL(28,2)) AS spot_cost,
             CAST(coalesce(sum(round(ondemandprice * CAST(node_ct AS DECIMAL(10,0)) * walltime_hrs, 2)), 0) AS DECIMAL(28,2)) AS on_demand_cost
      FROM est WHERE node_ct IS NOT NULL GROUP BY site, year, month)
