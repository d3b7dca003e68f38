-- Price documents with attributes read case-insensitively (first match in document order) and
-- the USD price of the first price dimension of the first on-demand term.
WITH d AS (
    SELECT sku, CAST(fetched_at AS TIMESTAMP) AS fetched_at, doc,
           json_extract(doc, '$.product.attributes') AS a,
           json_extract(doc, '$.terms.OnDemand') AS od
    FROM price_docs),
k AS (SELECT *, json_keys(a) AS ak,
             json_extract(od, '$."' || json_keys(od)[1] || '".priceDimensions') AS dims
      FROM d),
f AS (
    SELECT sku, fetched_at, doc,
           json_extract_string(a, '$."' || list_filter(ak, lambda x: lower(x) = 'instancetype')[1] || '"') AS instancetype,
           json_extract_string(a, '$."' || list_filter(ak, lambda x: lower(x) = 'operatingsystem')[1] || '"') AS operating_system,
           json_extract_string(a, '$."' || list_filter(ak, lambda x: lower(x) = 'location')[1] || '"') AS location,
           json_extract_string(a, '$."' || list_filter(ak, lambda x: lower(x) = 'preinstalledsw')[1] || '"') AS pre_installed_sw,
           json_extract_string(a, '$."' || list_filter(ak, lambda x: lower(x) = 'tenancy')[1] || '"') AS tenancy,
           json_extract_string(a, '$."' || list_filter(ak, lambda x: lower(x) = 'capacitystatus')[1] || '"') AS capacity_status,
           json_extract_string(a, '$."' || list_filter(ak, lambda x: lower(x) = 'currentgeneration')[1] || '"') AS current_generation,
           json_extract_string(a, '$."' || list_filter(ak, lambda x: lower(x) = 'vcpu')[1] || '"') AS vcpu_text,
           json_extract_string(a, '$."' || list_filter(ak, lambda x: lower(x) = 'memory')[1] || '"') AS memory_text,
           json_extract_string(a, '$."' || list_filter(ak, lambda x: lower(x) = 'gpu')[1] || '"') AS gpu_text,
           json_extract_string(dims, '$."' || json_keys(dims)[1] || '".pricePerUnit.USD') AS usd_text
    FROM k)
SELECT sku, fetched_at, doc, instancetype, operating_system, location, pre_installed_sw, tenancy, capacity_status,
       current_generation, usd_text, vcpu_text, memory_text,
       CASE WHEN regexp_full_match(trim(vcpu_text), '[+-]?[0-9]+') THEN TRY_CAST(trim(vcpu_text) AS BIGINT) END AS vcpu,
       CAST(round(TRY_CAST(nullif(regexp_extract(replace(memory_text, ',', ''), '([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), 0) AS BIGINT) AS memory,
       CASE WHEN gpu_text IS NULL THEN 0
            WHEN regexp_full_match(trim(gpu_text), '[+-]?[0-9]+') THEN TRY_CAST(trim(gpu_text) AS BIGINT) END AS gpu,
       CASE WHEN regexp_full_match(trim(usd_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(trim(usd_text) AS DECIMAL(38,10)) AS DECIMAL(20,10)) END AS ondemand_usd
FROM f
