-- US buy and sell flags per issuer and filing date, each direction tested on its own rows.
WITH u AS (
  SELECT *, (CASE WHEN regexp_matches(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS g_date, coalesce(upper(regexp_replace(buyer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN') AS g_party, (CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END) AS g_price,
         CASE WHEN upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('P', 'A', 'C') THEN 'buy' WHEN upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('S', 'D', 'F') THEN 'sell' ELSE 'none' END AS g_dir
  FROM us_trades
),
g AS (
  SELECT issuer, g_date, g_dir, count(DISTINCT g_party) AS parties, count(g_price) AS priced,
         max(g_price) - min(g_price) AS span, CAST(quantile_cont(g_price, 0.5) AS DOUBLE) AS med
  FROM u WHERE g_dir IN ('buy', 'sell') AND issuer IS NOT NULL AND g_date IS NOT NULL
  GROUP BY issuer, g_date, g_dir
),
f AS (SELECT * FROM g WHERE parties >= 2 AND priced >= 2 AND (span <= 0.02 OR (med <> 0 AND span <= 0.003 * abs(med))))
SELECT u.accession_url, u.buyer, u.issuer, u.filing_date, u.price, u.transaction_code,
       u.g_dir = 'buy' AND f.parties IS NOT NULL AS coordinated_buy,
       CASE WHEN u.g_dir = 'buy' THEN coalesce(f.parties, 0) ELSE 0 END AS coordinated_buy_parties,
       CASE WHEN u.g_dir = 'buy' THEN f.span END AS coord_buy_span_abs,
       CASE WHEN u.g_dir = 'buy' AND f.parties IS NOT NULL THEN CASE WHEN f.med = 0 THEN f.span ELSE f.span / abs(f.med) END END AS coord_buy_span_pct,
       CASE WHEN u.g_dir = 'buy' THEN 'issuer-filing-date' ELSE '' END AS coord_buy_basis,
       u.g_dir = 'sell' AND f.parties IS NOT NULL AS coordinated_sell,
       CASE WHEN u.g_dir = 'sell' THEN coalesce(f.parties, 0) ELSE 0 END AS coordinated_sell_parties,
       CASE WHEN u.g_dir = 'sell' THEN f.span END AS coord_sell_span_abs,
       CASE WHEN u.g_dir = 'sell' AND f.parties IS NOT NULL THEN CASE WHEN f.med = 0 THEN f.span ELSE f.span / abs(f.med) END END AS coord_sell_span_pct,
       CASE WHEN u.g_dir = 'sell' THEN 'issuer-filing-date' ELSE '' END AS coord_sell_basis
FROM u LEFT JOIN f ON u.issuer = f.issuer AND u.g_date = f.g_date AND u.g_dir = f.g_dir
