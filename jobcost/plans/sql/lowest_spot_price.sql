-- uses: _zq, _latest
SELECT instancetype, min(price) AS spot, count(*) AS zones FROM latest
WHERE region = 'nw-east-1' AND price < 99 GROUP BY instancetype
