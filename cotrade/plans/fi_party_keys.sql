-- FI party identity: trimmed upper person plus ' / ' and the closely associated person.
SELECT line_no, upper(regexp_replace(coalesce(pdmr, ''), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) || CASE WHEN associated IS NOT NULL AND associated <> '' THEN ' / ' || upper(regexp_replace(associated, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) ELSE '' END AS party FROM fi_trades
