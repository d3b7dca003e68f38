-- Eligible offers: one row per (region, sku), latest fetch first, then the lower price.
SELECT r.region, d.sku, d.instancetype, d.vcpu, d.memory, d.gpu, d.ondemand_usd, d.fetched_at
FROM docs d JOIN cloud_regions r ON d.location = r.location
WHERE lower(trim(d.operating_system)) = 'linux' AND lower(trim(d.pre_installed_sw)) = 'na'
  AND lower(trim(d.tenancy)) = 'shared' AND lower(trim(d.capacity_status)) = 'used'
  AND lower(trim(d.current_generation)) = 'yes'
QUALIFY row_number() OVER (PARTITION BY r.region, d.sku
                           ORDER BY d.fetched_at DESC, d.ondemand_usd ASC NULLS LAST, d.instancetype ASC NULLS LAST) = 1
