-- Every US trade row with the coordinated-buy flags of its issuer and filing date.
WITH t AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(substr(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END AS g_date,
    coalesce(upper(regexp_replace(buyer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN') AS g_party,
    CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END AS g_price,
    coalesce(upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('P', 'A', 'C'), false) AS g_buy
  FROM us_trades
),
g AS (
  SELECT issuer, g_date, count(DISTINCT g_party) AS parties, count(g_price) AS priced,
         max(g_price) - min(g_price) AS span, CAST(quantile_cont(g_price, 0.5) AS DOUBLE) AS med
  FROM t WHERE g_buy AND issuer IS NOT NULL AND g_date IS NOT NULL
  GROUP BY issuer, g_date
),
f AS (
  SELECT * FROM g
  WHERE parties >= 2 AND priced >= 2 AND (span <= 0.02 OR (med <> 0 AND span <= 0.003 * abs(med)))
)
SELECT t.accession_url, t.buyer, t.issuer, t.ticker, t.trade_date, t.filing_date, t.price,
       t.price_min_from_note, t.price_max_from_note, t.shares, t.transaction_code, t.xml_url,
       f.parties IS NOT NULL AS coordinated,
       coalesce(f.parties, 0) AS coordinated_buyers,
       f.span AS coord_span_abs,
       CASE WHEN f.parties IS NULL THEN NULL WHEN f.med = 0 THEN f.span ELSE f.span / abs(f.med) END AS coord_span_pct,
       'issuer-filing-date' AS coord_basis
FROM t LEFT JOIN f ON t.issuer = f.issuer AND t.g_date = f.g_date
