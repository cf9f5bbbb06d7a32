-- Buy and sell marks of every FI row by its nature of transaction.
SELECT line_no, nature, coalesce(regexp_matches(nature, '(?i)(acquisition|purchase|förvärv|köp)'), false) AS is_buy, coalesce(regexp_matches(nature, '(?i)(sale|disposal|försälj|avyttr)'), false) AS is_sell FROM fi_trades
