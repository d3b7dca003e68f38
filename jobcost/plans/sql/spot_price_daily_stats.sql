SELECT instancetype, zone, product, CAST(CAST(ts AS TIMESTAMP) AS DATE) AS day, count(*) AS quotes,
       min(price) AS min_price, max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS avg_price,
       arg_min(price, (ts, price)) AS first_price, arg_min(price, (-epoch_us(ts), price)) AS last_price
FROM spot_quotes GROUP BY instancetype, zone, product, CAST(CAST(ts AS TIMESTAMP) AS DATE)
