-- US trades whose ticker is 1-6 characters as stored and has no dot.
SELECT accession_url, buyer, issuer, ticker, transaction_code, price
FROM us_trades
WHERE ticker IS NOT NULL AND length(ticker) BETWEEN 1 AND 6 AND NOT contains(ticker, '.')
