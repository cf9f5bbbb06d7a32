-- US issuer-days passing the coordination test (abs 0.02, pct 0.003 of |median|, 2 parties, 2 prices).
WITH t AS (
  SELECT
    issuer,
    CASE WHEN regexp_matches(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(substr(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END AS group_date,
    coalesce(upper(regexp_replace(buyer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN') AS party,
    CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END AS p
  FROM us_trades
  WHERE upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('P', 'A', 'C')
),
g AS (
  SELECT issuer, group_date, count(DISTINCT party) AS parties, count(p) AS priced,
         max(p) - min(p) AS span, CAST(quantile_cont(p, 0.5) AS DOUBLE) AS median_price
  FROM t WHERE issuer IS NOT NULL AND group_date IS NOT NULL
  GROUP BY issuer, group_date
)
SELECT issuer, group_date, parties, priced, span,
       CASE WHEN median_price = 0 THEN span ELSE span / abs(median_price) END AS span_pct,
       median_price,
       coalesce(span <= 0.02, false) AS by_abs,
       coalesce(median_price <> 0 AND span <= 0.003 * abs(median_price), false) AS by_pct
FROM g
WHERE parties >= 2 AND priced >= 2
  AND (span <= 0.02 OR (median_price <> 0 AND span <= 0.003 * abs(median_price)))
