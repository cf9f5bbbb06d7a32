-- FI groups passing the coordination test after revision dedupe.
WITH k AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END) AS g_date, (CASE WHEN regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?') <> '' THEN CAST(replace(regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?'), ',', '.') AS DOUBLE) END) AS g_price, (CASE WHEN regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?') <> '' THEN CAST(replace(regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?'), ',', '.') AS DOUBLE) END) AS g_volume,
         upper(regexp_replace(coalesce(pdmr, ''), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) || CASE WHEN associated IS NOT NULL AND associated <> '' THEN ' / ' || upper(regexp_replace(associated, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) ELSE '' END AS g_party, CASE WHEN lower(regexp_replace(status, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) = 'revised' THEN 2 WHEN lower(regexp_replace(status, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) = 'notification' THEN 1 ELSE 0 END AS g_rank
  FROM fi_trades
  WHERE coalesce(regexp_matches(nature, '(?i)(acquisition|purchase|förvärv|köp)'), false) AND NOT coalesce(lower(status) = 'history', false)
),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY issuer, g_date, tx_date, g_party, g_price, g_volume, currency, isin, instrument
                                 ORDER BY g_rank DESC, line_no) AS rn
    FROM k) WHERE rn = 1
),
g AS (
  SELECT issuer, g_date, currency, isin, count(DISTINCT g_party) AS parties, count(*) AS rows, count(g_price) AS priced,
         min(g_price) AS min_price, max(g_price) AS max_price, CAST(quantile_cont(g_price, 0.5) AS DOUBLE) AS median_price,
         max(g_price) - min(g_price) AS span
  FROM d WHERE issuer IS NOT NULL AND g_date IS NOT NULL AND currency IS NOT NULL AND isin IS NOT NULL
  GROUP BY issuer, g_date, currency, isin
)
SELECT issuer, g_date AS group_date, currency, isin, parties, rows, priced, span, span / greatest(median_price, 1e-9) AS span_pct, median_price
FROM g WHERE parties >= 2 AND priced >= 2 AND (span <= 0.02 OR span <= 0.003 * greatest(median_price, 1e-9))
