-- FI buy and sell flags on deduplicated rows that are a buy or a sell (a row may be both).
WITH k AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END) AS g_date, (CASE WHEN regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?') <> '' THEN CAST(replace(regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?'), ',', '.') AS DOUBLE) END) AS g_price, (CASE WHEN regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?') <> '' THEN CAST(replace(regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?'), ',', '.') AS DOUBLE) END) AS g_volume,
         upper(regexp_replace(coalesce(pdmr, ''), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) || CASE WHEN associated IS NOT NULL AND associated <> '' THEN ' / ' || upper(regexp_replace(associated, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) ELSE '' END AS g_party, CASE WHEN lower(regexp_replace(status, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) = 'revised' THEN 2 WHEN lower(regexp_replace(status, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) = 'notification' THEN 1 ELSE 0 END AS g_rank, coalesce(regexp_matches(nature, '(?i)(acquisition|purchase|förvärv|köp)'), false) AS g_buy, coalesce(regexp_matches(nature, '(?i)(sale|disposal|försälj|avyttr)'), false) AS g_sell, coalesce(lower(status) = 'history', false) AS g_hist
  FROM fi_trades
),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY issuer, g_date, tx_date, g_party, g_price, g_volume, currency, isin, instrument
                                 ORDER BY g_rank DESC, line_no) AS rn
    FROM k WHERE (g_buy OR g_sell) AND NOT g_hist) WHERE rn = 1
),
fb AS (
  SELECT issuer, g_date, currency, isin, count(DISTINCT g_party) AS parties, count(g_price) AS priced,
         max(g_price) - min(g_price) AS span, CAST(quantile_cont(g_price, 0.5) AS DOUBLE) AS med
  FROM d WHERE g_buy AND issuer IS NOT NULL AND g_date IS NOT NULL AND currency IS NOT NULL AND isin IS NOT NULL
  GROUP BY issuer, g_date, currency, isin
  HAVING count(DISTINCT g_party) >= 2 AND count(g_price) >= 2
     AND (max(g_price) - min(g_price) <= 0.02 OR max(g_price) - min(g_price) <= 0.003 * greatest(CAST(quantile_cont(g_price, 0.5) AS DOUBLE), 1e-9))
),
fs AS (
  SELECT issuer, g_date, currency, isin, count(DISTINCT g_party) AS parties, count(g_price) AS priced,
         max(g_price) - min(g_price) AS span, CAST(quantile_cont(g_price, 0.5) AS DOUBLE) AS med
  FROM d WHERE g_sell AND issuer IS NOT NULL AND g_date IS NOT NULL AND currency IS NOT NULL AND isin IS NOT NULL
  GROUP BY issuer, g_date, currency, isin
  HAVING count(DISTINCT g_party) >= 2 AND count(g_price) >= 2
     AND (max(g_price) - min(g_price) <= 0.02 OR max(g_price) - min(g_price) <= 0.003 * greatest(CAST(quantile_cont(g_price, 0.5) AS DOUBLE), 1e-9))
)
SELECT d.line_no, d.issuer, d.pdmr AS buyer, d.nature, d.g_price AS price,
       d.g_buy AND fb.parties IS NOT NULL AS coordinated_buy,
       CASE WHEN d.g_buy THEN coalesce(fb.parties, 0) ELSE 0 END AS coordinated_buy_parties,
       CASE WHEN d.g_buy THEN fb.span END AS coord_buy_span_abs,
       CASE WHEN d.g_buy THEN fb.span / greatest(fb.med, 1e-9) END AS coord_buy_span_pct,
       CASE WHEN d.g_buy THEN 'issuer-date' ELSE '' END AS coord_buy_basis,
       d.g_sell AND fs.parties IS NOT NULL AS coordinated_sell,
       CASE WHEN d.g_sell THEN coalesce(fs.parties, 0) ELSE 0 END AS coordinated_sell_parties,
       CASE WHEN d.g_sell THEN fs.span END AS coord_sell_span_abs,
       CASE WHEN d.g_sell THEN fs.span / greatest(fs.med, 1e-9) END AS coord_sell_span_pct,
       CASE WHEN d.g_sell THEN 'issuer-date' ELSE '' END AS coord_sell_basis
FROM d LEFT JOIN fb ON d.issuer = fb.issuer AND d.g_date = fb.g_date AND d.currency = fb.currency AND d.isin = fb.isin LEFT JOIN fs ON d.issuer = fs.issuer AND d.g_date = fs.g_date AND d.currency = fs.currency AND d.isin = fs.isin
