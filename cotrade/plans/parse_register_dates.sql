-- FI publication and transaction dates: d/M/yyyy, yyyy-M-d or d-M-yyyy of the first token.
SELECT line_no, coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(pub_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END) AS pub_date, coalesce(CASE WHEN regexp_full_match(split_part(regexp_replace(tx_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(tx_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(tx_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(split_part(regexp_replace(tx_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(tx_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(tx_date, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END) AS tx_date FROM fi_trades
