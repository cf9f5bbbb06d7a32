-- FI rows whose issuer contains 'rimfrost' in any case.
SELECT line_no, issuer, pub_date, pdmr, nature, price FROM fi_trades WHERE coalesce(regexp_matches(issuer, '(?i)rimfrost'), false)
