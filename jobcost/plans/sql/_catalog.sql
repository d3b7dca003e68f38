-- The catalog of every region: standard types, latest fetch, lowest latest-zone spot price, discount.
WITH t AS (
    SELECT * FROM offers
    WHERE instancetype IS NOT NULL AND instr(lower(instancetype), '.') > 0
      AND NOT suffix(split_part(lower(instancetype), '.', 1), 'a')
      AND NOT suffix(split_part(lower(instancetype), '.', 1), 'n')
      AND NOT suffix(substr(lower(instancetype), instr(lower(instancetype), '.') + 1), 'metal')
      AND substr(lower(instancetype), 1, 1) IN ('c', 'm', 'r', 'p')
    QUALIFY row_number() OVER (PARTITION BY region, instancetype
                               ORDER BY fetched_at DESC, ondemand_usd ASC NULLS LAST, sku) = 1),
s AS (SELECT region, instancetype, min(price) AS spot FROM latest WHERE price < 99 GROUP BY region, instancetype)
SELECT CAST(CASE WHEN s.spot IS NULL OR t.ondemand_usd = 0 THEN 0
                 ELSE trunc((100 * (t.ondemand_usd - s.spot)) / t.ondemand_usd) END AS BIGINT) AS discount,
       t.gpu, t.instancetype, t.memory,
       CAST(round(t.ondemand_usd, 5) AS DECIMAL(12,5)) AS ondemandprice,
       CAST(round(coalesce(s.spot, 0), 5) AS DECIMAL(12,5)) AS spotprice,
       t.vcpu, t.region
FROM t LEFT JOIN s ON t.region = s.region AND t.instancetype = s.instancetype
