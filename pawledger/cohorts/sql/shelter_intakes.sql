-- Visits that bring an animal into the shelter's care.
SELECT *, (tin_date_created::DATE - DATE '0001-01-07') // 7 AS intake_week
FROM txn_visit
WHERE intake_type IN ('TransferIn', 'Stray', '[Return]', 'OwnerSurrender')
