-- Trades of one filing repeated for two or more distinct reporting owners.
SELECT accession_url, transaction_code, trade_date, shares, price,
       count(DISTINCT coalesce(upper(regexp_replace(buyer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN')) AS owners, count(*) AS rows
FROM us_trades
GROUP BY accession_url, transaction_code, trade_date, shares, price
HAVING count(DISTINCT coalesce(upper(regexp_replace(buyer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN')) >= 2
