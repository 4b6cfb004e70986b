-- One row per failed disk: its first failure, where it happened, that day's readings, days seen.
WITH first_fail AS (
  SELECT serial_number, min(ts) AS fail_ts FROM accepted WHERE failure = 1 GROUP BY serial_number
), fail_event AS (
  SELECT f.serial_number, f.fail_ts, CAST(f.fail_ts AS DATE) AS fail_day,
         min(a.vault_id) AS vault_id
  FROM first_fail f JOIN accepted a
    ON a.serial_number = f.serial_number AND a.ts = f.fail_ts AND a.failure = 1
  GROUP BY ALL
), fail_model AS (
  SELECT e.serial_number, min(a.model) AS model
  FROM fail_event e JOIN accepted a
    ON a.serial_number = e.serial_number AND a.ts = e.fail_ts AND a.failure = 1
   AND a.vault_id = e.vault_id
  GROUP BY ALL
), day_readings AS (
  SELECT e.serial_number, max(a.power_on_hours) AS fail_hours, max(a.temperature) AS fail_temperature
  FROM fail_event e JOIN accepted a ON a.serial_number = e.serial_number AND a.day = e.fail_day
  GROUP BY ALL
), seen AS (
  SELECT serial_number, CAST(count(DISTINCT day) AS BIGINT) AS days_seen
  FROM accepted WHERE serial_number IN (SELECT serial_number FROM first_fail)
  GROUP BY serial_number
)
SELECT e.serial_number, e.fail_ts, e.fail_day, e.vault_id, m.model,
       r.fail_hours, r.fail_temperature, s.days_seen
FROM fail_event e JOIN fail_model m USING (serial_number)
JOIN day_readings r USING (serial_number) JOIN seen s USING (serial_number)
