-- Party keys with the raw name variants (null counted once) and rows behind each.
SELECT coalesce(upper(regexp_replace(buyer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), 'NAN') AS party,
       count(DISTINCT buyer) + max(CASE WHEN buyer IS NULL THEN 1 ELSE 0 END) AS variants,
       count(*) AS rows
FROM us_trades
GROUP BY 1
