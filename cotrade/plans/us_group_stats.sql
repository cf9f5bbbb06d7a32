-- Per issuer and filing date: statistics of the buy rows the coordination test uses.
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
)
SELECT issuer, group_date,
       count(DISTINCT party) AS parties,
       count(*) AS buy_rows,
       count(p) AS priced,
       min(p) AS min_price,
       max(p) AS max_price,
       CAST(quantile_cont(p, 0.5) AS DOUBLE) AS median_price,
       max(p) - min(p) AS span
FROM t
WHERE issuer IS NOT NULL AND group_date IS NOT NULL
GROUP BY issuer, group_date
