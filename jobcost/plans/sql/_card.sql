-- The current, typed version of each (region, instancetype) of the rate card.
WITH typed AS (
    SELECT trim(region) AS region, trim(instancetype) AS instancetype, CAST(uploaded_at AS TIMESTAMP) AS uploaded_at,
           CASE WHEN regexp_full_match(trim(discount), '[+-]?[0-9]+') THEN TRY_CAST(trim(discount) AS BIGINT) END AS discount,
           CASE WHEN regexp_full_match(trim(gpu), '[+-]?[0-9]+') THEN TRY_CAST(trim(gpu) AS BIGINT) END AS gpu,
           CASE WHEN regexp_full_match(trim(memory), '[+-]?[0-9]+') THEN TRY_CAST(trim(memory) AS BIGINT) END AS memory,
           CASE WHEN regexp_full_match(trim(ondemandprice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(trim(ondemandprice) AS DECIMAL(38,10)) AS DECIMAL(12,5)) END AS ondemandprice,
           CASE WHEN regexp_full_match(trim(spotprice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(trim(spotprice) AS DECIMAL(38,10)) AS DECIMAL(12,5)) END AS spotprice,
           CASE WHEN regexp_full_match(trim(vcpu), '[+-]?[0-9]+') THEN TRY_CAST(trim(vcpu) AS BIGINT) END AS vcpu
    FROM rate_card
)
SELECT region, instancetype, uploaded_at, discount, gpu, memory, ondemandprice, spotprice, vcpu
FROM typed
QUALIFY row_number() OVER (PARTITION BY region, instancetype
                           ORDER BY uploaded_at DESC, spotprice ASC NULLS LAST, ondemandprice ASC NULLS LAST,
                                    vcpu ASC NULLS LAST, memory ASC NULLS LAST, gpu ASC NULLS LAST,
                                    discount ASC NULLS LAST) = 1
