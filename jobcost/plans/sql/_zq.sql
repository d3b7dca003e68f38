-- Linux spot quotes tagged with the region of their zone (zones missing from cloud_zones dropped).
SELECT z.region, q.instancetype, q.zone, q.product, q.price, CAST(q.ts AS TIMESTAMP) AS ts
FROM spot_quotes q JOIN cloud_zones z ON q.zone = z.zone
WHERE q.product = 'Linux/UNIX (VPC)'
