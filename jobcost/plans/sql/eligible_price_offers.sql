-- uses: _docs, _offers
SELECT * FROM offers
