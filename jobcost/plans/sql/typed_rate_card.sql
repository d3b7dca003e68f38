-- uses: _card
SELECT * FROM card
