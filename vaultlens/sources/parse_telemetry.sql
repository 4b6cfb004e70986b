-- Accepted telemetry messages as typed events.
SELECT "partition", "offset", ts, serial_number, model, failure, vault_id,
       power_on_hours, temperature
FROM decoded
WHERE reason IS NULL
