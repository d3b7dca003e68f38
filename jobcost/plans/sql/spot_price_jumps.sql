WITH q AS (SELECT DISTINCT instancetype, zone, product, price, CAST(ts AS TIMESTAMP) AS ts FROM spot_quotes
           WHERE product = 'Linux/UNIX (VPC)' AND price < 99),
p AS (SELECT instancetype, zone, ts, price,
             lag(ts) OVER w AS prev_ts, lag(price) OVER w AS prev_price
      FROM q WINDOW w AS (PARTITION BY instancetype, zone ORDER BY ts, price))
SELECT instancetype, zone, ts, prev_ts, prev_price, price,
       CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) AS change
FROM p WHERE prev_price IS NOT NULL AND abs(price - prev_price) > prev_price * 0.25
