-- uses: _docs, _offers, _zq, _latest, _catalog
SELECT discount, gpu, instancetype, memory, ondemandprice, spotprice, vcpu FROM catalog WHERE region = 'nw-east-1'
