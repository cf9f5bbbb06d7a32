-- FI insiders reporting trades in two or more issuers.
SELECT upper(regexp_replace(pdmr, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS person, count(DISTINCT upper(regexp_replace(issuer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'))) AS issuers, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(regexp_matches(nature, '(?i)(acquisition|purchase|förvärv|köp)'), false)) AS buy_rows
FROM fi_trades WHERE pdmr IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT upper(regexp_replace(issuer, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'))) >= 2
