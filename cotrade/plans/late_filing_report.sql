-- US trades reported more than 2 calendar days after the trade.
WITH u AS (
  SELECT *, (CASE WHEN regexp_matches(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS f_date, (CASE WHEN regexp_matches(regexp_replace(trade_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(regexp_replace(trade_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS t_date,
         coalesce(upper(regexp_replace(buyer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN') AS party, (CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END) AS p, (CASE WHEN regexp_full_match(regexp_replace(shares, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(shares, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END) AS sh,
         CASE WHEN upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('P', 'A', 'C') THEN 'buy' WHEN upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('S', 'D', 'F') THEN 'sell' ELSE 'none' END AS dir
  FROM us_trades
)
SELECT accession_url, buyer, t_date AS trade_date, transaction_code, min(f_date) AS filing_date,
       CAST(min(f_date) - t_date AS INTEGER) AS lag_days, count(*) AS rows
FROM u WHERE t_date IS NOT NULL AND f_date IS NOT NULL AND f_date - t_date > 2
GROUP BY accession_url, buyer, t_date, transaction_code
