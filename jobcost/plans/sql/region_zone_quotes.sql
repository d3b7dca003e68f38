-- uses: _zq
SELECT * FROM zq WHERE region = 'nw-east-1'
