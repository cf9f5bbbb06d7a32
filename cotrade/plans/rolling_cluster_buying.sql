-- US issuers where 3+ distinct parties bought with trade dates in a 5-day window ending on a buy day.
WITH u AS (
  SELECT *, (CASE WHEN regexp_matches(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS f_date, (CASE WHEN regexp_matches(regexp_replace(trade_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(regexp_replace(trade_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS t_date,
         coalesce(upper(regexp_replace(buyer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN') AS party, (CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END) AS p, (CASE WHEN regexp_full_match(regexp_replace(shares, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(shares, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END) AS sh,
         CASE WHEN upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('P', 'A', 'C') THEN 'buy' WHEN upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('S', 'D', 'F') THEN 'sell' ELSE 'none' END AS dir
  FROM us_trades
),
b AS (SELECT issuer, t_date, party FROM u WHERE dir = 'buy' AND issuer IS NOT NULL AND t_date IS NOT NULL),
ends AS (SELECT DISTINCT issuer, t_date AS window_end FROM b)
SELECT e.issuer, e.window_end, count(DISTINCT b.party) AS parties, count(*) AS buy_rows
FROM ends e JOIN b ON b.issuer = e.issuer AND b.t_date BETWEEN e.window_end - 4 AND e.window_end
GROUP BY e.issuer, e.window_end
HAVING count(DISTINCT b.party) >= 3
