-- US trade rows occurring more than once (all 12 columns equal, nulls equal).
SELECT accession_url, buyer, transaction_code, trade_date, price, count(*) AS copies
FROM us_trades
GROUP BY accession_url, buyer, issuer, ticker, trade_date, filing_date, price, price_min_from_note,
         price_max_from_note, shares, transaction_code, xml_url
HAVING count(*) > 1
