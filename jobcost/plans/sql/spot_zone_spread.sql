-- uses: _zq, _latest
SELECT region, instancetype, count(*) AS zones, min(price) AS min_price, max(price) AS max_price,
       CAST(max(price) - min(price) AS DECIMAL(18,10)) AS spread, arg_min(zone, (price, zone)) AS cheapest_zone
FROM latest WHERE price < 99 GROUP BY region, instancetype
