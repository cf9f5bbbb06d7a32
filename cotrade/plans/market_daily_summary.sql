-- One daily view of both markets: rows, buy rows, buying parties and issuers.
WITH u AS (
  SELECT *, (CASE WHEN regexp_matches(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS f_date, (CASE WHEN regexp_matches(regexp_replace(trade_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(regexp_replace(trade_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS t_date,
         coalesce(upper(regexp_replace(buyer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN') AS party, (CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END) AS p, (CASE WHEN regexp_full_match(regexp_replace(shares, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(shares, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END) AS sh,
         CASE WHEN upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('P', 'A', 'C') THEN 'buy' WHEN upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('S', 'D', 'F') THEN 'sell' ELSE 'none' END AS dir
  FROM us_trades
),
both_markets AS (
  SELECT 'US' AS market, f_date AS day, issuer, dir = 'buy' AS is_buy, party FROM u
  UNION ALL
  SELECT 'FI', coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END), issuer, coalesce(regexp_matches(nature, '(?i)(acquisition|purchase|förvärv|köp)'), false), upper(regexp_replace(coalesce(pdmr, ''), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) FROM fi_trades
)
SELECT market, day, count(*) AS rows, count(*) FILTER (WHERE is_buy) AS buy_rows,
       count(DISTINCT party) FILTER (WHERE is_buy) AS buy_parties, count(DISTINCT issuer) AS issuers
FROM both_markets WHERE day IS NOT NULL GROUP BY market, day
