-- uses: _docs, _offers, _zq, _latest, _catalog, _card
SELECT coalesce(b.region, c.region) AS region, coalesce(b.instancetype, c.instancetype) AS instancetype,
       CASE WHEN c.region IS NULL THEN 'added' WHEN b.region IS NULL THEN 'removed' ELSE 'changed' END AS status,
       b.spotprice AS built_spotprice, c.spotprice AS card_spotprice
FROM catalog b FULL OUTER JOIN card c ON b.region = c.region AND b.instancetype = c.instancetype
WHERE c.region IS NULL OR b.region IS NULL
   OR b.vcpu IS DISTINCT FROM c.vcpu OR b.memory IS DISTINCT FROM c.memory OR b.gpu IS DISTINCT FROM c.gpu
   OR b.ondemandprice IS DISTINCT FROM c.ondemandprice OR b.spotprice IS DISTINCT FROM c.spotprice
