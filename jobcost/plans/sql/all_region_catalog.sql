-- uses: _docs, _offers, _zq, _latest, _catalog
SELECT * FROM catalog
