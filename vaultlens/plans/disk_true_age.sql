-- Hours of a disk plus, for each reset so far, the reading right before it.
WITH readings AS (
  SELECT serial_number, ts, max(power_on_hours) AS reported_hours
  FROM accepted WHERE power_on_hours IS NOT NULL GROUP BY ALL
), resets AS (
  SELECT *, lag(reported_hours) OVER (PARTITION BY serial_number ORDER BY ts) AS before FROM readings
), marked AS (
  SELECT *, coalesce(reported_hours < before / 2, false) AS reset FROM resets
)
SELECT r.serial_number, r.ts, r.reported_hours, count(e.ts) AS resets,
       r.reported_hours + coalesce(sum(e.before), 0) AS true_hours
FROM marked r LEFT JOIN marked e ON e.serial_number = r.serial_number AND e.ts <= r.ts AND e.reset
GROUP BY r.serial_number, r.ts, r.reported_hours
