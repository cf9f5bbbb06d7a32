-- FI price and volume text to numbers (Swedish or English conventions).
SELECT line_no, (CASE WHEN regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?') <> '' THEN CAST(replace(regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(price, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?'), ',', '.') AS DOUBLE) END) AS price, (CASE WHEN regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?') <> '' THEN CAST(replace(regexp_extract((CASE WHEN contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',') AND NOT contains(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), '.') THEN replace(replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', ''), ',', '.') ELSE replace(regexp_replace(replace(volume, chr(160), chr(32)), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', '') END), '-?\d+(?:[.,]\d+)?'), ',', '.') AS DOUBLE) END) AS volume FROM fi_trades
