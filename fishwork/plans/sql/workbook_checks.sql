-- uses: relinked_stocks
SELECT * FROM relinked_stocks
