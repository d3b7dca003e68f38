SELECT site, col0, col1, col2, col3, count(*) AS copies, count(DISTINCT landed_at) AS deliveries,
       CAST(min(landed_at) AS TIMESTAMP) AS first_landed, CAST(max(landed_at) AS TIMESTAMP) AS last_landed
FROM acct_log GROUP BY site, col0, col1, col2, col3 HAVING count(*) > 1
