-- FI rows whose nature reads as a purchase.
SELECT line_no, nature, issuer, pdmr FROM fi_trades WHERE coalesce(regexp_matches(nature, '(?i)(acquisition|purchase|förvärv|köp)'), false)
