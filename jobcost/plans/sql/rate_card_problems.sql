SELECT region, instancetype, CAST(uploaded_at AS TIMESTAMP) AS uploaded_at, reasons FROM (
  SELECT region, instancetype, uploaded_at, list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(trim(vcpu), '[+-]?[0-9]+') AND TRY_CAST(trim(vcpu) AS BIGINT) IS NOT NULL, false) THEN 'bad_vcpu' END,
      CASE WHEN NOT coalesce(regexp_full_match(trim(memory), '[+-]?[0-9]+') AND TRY_CAST(trim(memory) AS BIGINT) IS NOT NULL, false) THEN 'bad_memory' END,
      CASE WHEN NOT coalesce(regexp_full_match(trim(gpu), '[+-]?[0-9]+') AND TRY_CAST(trim(gpu) AS BIGINT) IS NOT NULL, false) THEN 'bad_gpu' END,
      CASE WHEN od IS NULL THEN 'bad_ondemand' END,
      CASE WHEN sp IS NULL THEN 'bad_spot' END,
      CASE WHEN sp > od THEN 'spot_above_ondemand' END,
      CASE WHEN NOT coalesce(
            instr(lower(trim(instancetype)), '.') > 0
            AND NOT suffix(split_part(lower(trim(instancetype)), '.', 1), 'a')
            AND NOT suffix(split_part(lower(trim(instancetype)), '.', 1), 'n')
            AND NOT suffix(substr(lower(trim(instancetype)), instr(lower(trim(instancetype)), '.') + 1), 'metal')
            AND substr(lower(trim(instancetype)), 1, 1) IN ('c', 'm', 'r', 'p'), false) THEN 'nonstandard_type' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *,
          CASE WHEN regexp_full_match(trim(ondemandprice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ondemandprice) AS DECIMAL(38,10)) END AS od,
          CASE WHEN regexp_full_match(trim(spotprice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(spotprice) AS DECIMAL(38,10)) END AS sp
        FROM rate_card))
WHERE len(reasons) > 0
