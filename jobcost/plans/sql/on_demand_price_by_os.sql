-- uses: _docs
WITH c AS (
    SELECT r.region, d.instancetype, lower(trim(d.operating_system)) AS os, d.ondemand_usd
    FROM docs d JOIN cloud_regions r ON d.location = r.location
    WHERE lower(trim(d.tenancy)) = 'shared' AND lower(trim(d.pre_installed_sw)) = 'na'
      AND lower(trim(d.capacity_status)) = 'used'
    QUALIFY row_number() OVER (PARTITION BY r.region, d.instancetype, lower(trim(d.operating_system))
                               ORDER BY d.fetched_at DESC, d.ondemand_usd ASC NULLS LAST) = 1)
SELECT region, instancetype,
       max(ondemand_usd) FILTER (WHERE os = 'linux') AS linux, max(ondemand_usd) FILTER (WHERE os = 'windows') AS windows,
       max(ondemand_usd) FILTER (WHERE os = 'rhel') AS rhel, max(ondemand_usd) FILTER (WHERE os = 'suse') AS suse
FROM c GROUP BY region, instancetype
