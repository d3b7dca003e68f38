-- The latest quote of each (region, instancetype, zone), ties to the lower price.
SELECT region, instancetype, zone, price, ts FROM zq
QUALIFY row_number() OVER (PARTITION BY region, instancetype, zone ORDER BY ts DESC, price ASC) = 1
