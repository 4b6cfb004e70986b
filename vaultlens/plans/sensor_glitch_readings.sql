-- Per day, vault and model: readings that look like sensor faults, and disks whose
-- power-on counter fell below their largest reading of an earlier day.
WITH per_disk_day AS (
  SELECT day, vault_id, model, serial_number, count(*) AS readings,
         count(*) FILTER (WHERE temperature IS NULL) AS temp_missing,
         count(*) FILTER (WHERE temperature = 0) AS temp_zero,
         count(*) FILTER (WHERE temperature = 255) AS temp_255,
         count(*) FILTER (WHERE power_on_hours IS NULL) AS hours_missing,
         min(power_on_hours) AS min_hours, max(power_on_hours) AS max_hours
  FROM accepted GROUP BY ALL
), flagged AS (
  SELECT d.*,
         (SELECT max(e.max_hours) FROM per_disk_day e
          WHERE e.serial_number = d.serial_number AND e.day < d.day) AS earlier_max
  FROM per_disk_day d
)
SELECT day, vault_id, model, CAST(count(*) AS BIGINT) AS disks,
       CAST(sum(readings) AS BIGINT) AS readings,
       CAST(sum(temp_missing) AS BIGINT) AS temp_missing,
       CAST(sum(temp_zero) AS BIGINT) AS temp_zero,
       CAST(sum(temp_255) AS BIGINT) AS temp_255,
       CAST(sum(hours_missing) AS BIGINT) AS hours_missing,
       CAST(count(*) FILTER (WHERE min_hours < earlier_max) AS BIGINT) AS hours_resets
FROM flagged GROUP BY ALL
