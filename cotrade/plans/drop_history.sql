-- FI rows whose status is not 'history' (any case, not trimmed); null status stays.
SELECT line_no, status, issuer FROM fi_trades WHERE NOT coalesce(lower(status) = 'history', false)
