-- Accepted disk events of the CSV rows, repeats kept.
SELECT ts, serial_number, model, failure, vault_id, power_on_hours, temperature, day
FROM accepted
