-- US groups and rows flagged under a 5 x 5 grid of absolute and relative tolerances.
WITH u AS (
  SELECT *, (CASE WHEN regexp_matches(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(regexp_replace(filing_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS f_date, (CASE WHEN regexp_matches(regexp_replace(trade_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(substr(regexp_replace(trade_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS t_date,
         coalesce(upper(regexp_replace(buyer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN') AS party, (CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(price, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END) AS p, (CASE WHEN regexp_full_match(regexp_replace(shares, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(shares, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS DOUBLE) END) AS sh,
         CASE WHEN upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('P', 'A', 'C') THEN 'buy' WHEN upper(regexp_replace(transaction_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('S', 'D', 'F') THEN 'sell' ELSE 'none' END AS dir
  FROM us_trades
),
g AS (
  SELECT issuer, f_date, count(DISTINCT party) FILTER (WHERE dir = 'buy') AS parties,
         count(p) FILTER (WHERE dir = 'buy') AS priced,
         max(p) FILTER (WHERE dir = 'buy') - min(p) FILTER (WHERE dir = 'buy') AS span,
         CAST(quantile_cont(p, 0.5) FILTER (WHERE dir = 'buy') AS DOUBLE) AS med, count(*) AS all_rows
  FROM u WHERE issuer IS NOT NULL AND f_date IS NOT NULL GROUP BY issuer, f_date
),
grid AS (SELECT a.abs_tol, p.pct_tol FROM (VALUES (0.0), (0.01), (0.02), (0.05), (0.10)) a(abs_tol),
                                      (VALUES (0.0), (0.001), (0.003), (0.005), (0.01)) p(pct_tol))
SELECT CAST(grid.abs_tol AS DOUBLE) AS abs_tol, CAST(grid.pct_tol AS DOUBLE) AS pct_tol,
       count(g.issuer) AS flagged_groups, coalesce(sum(g.all_rows), 0) AS flagged_rows
FROM grid LEFT JOIN g ON g.parties >= 2 AND g.priced >= 2
  AND (g.span <= CAST(grid.abs_tol AS DOUBLE) OR (g.med <> 0 AND g.span <= CAST(grid.pct_tol AS DOUBLE) * abs(g.med)))
GROUP BY grid.abs_tol, grid.pct_tol
