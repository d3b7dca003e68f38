-- uses: _zq, _latest
SELECT instancetype, zone, price, ts FROM latest WHERE region = 'nw-east-1'
