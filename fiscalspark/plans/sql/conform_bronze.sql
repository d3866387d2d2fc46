-- Bronze rows whose fields fit the declared widths.
SELECT * FROM landing_b
WHERE coalesce(length(period), 0) <= 20 AND coalesce(length(ministry), 0) <= 200 AND coalesce(length(agency), 0) <= 200
  AND coalesce(length(committed), 0) <= 50 AND coalesce(length(settled), 0) <= 50 AND coalesce(length(paid), 0) <= 50
  AND coalesce(length(carryover), 0) <= 50 AND coalesce(length(carryover_paid), 0) <= 50
