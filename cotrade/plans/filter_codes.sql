-- US trades whose transaction code, as stored, is P or C.
SELECT accession_url, buyer, issuer, transaction_code, price
FROM us_trades
WHERE transaction_code IN ('P', 'C')
