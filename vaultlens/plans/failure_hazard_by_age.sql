WITH disks AS (
  SELECT serial_number, min(power_on_hours) AS entry, max(power_on_hours) AS exit, bool_or(failure = 1) AS failed
  FROM accepted
  WHERE serial_number NOT IN (
    SELECT late.serial_number FROM accepted AS late JOIN accepted AS early
      ON late.serial_number = early.serial_number AND early.ts < late.ts
         AND late.power_on_hours < early.power_on_hours)
  GROUP BY serial_number HAVING count(power_on_hours) > 0
), steps AS (
  SELECT exit AS age_hours, count(*) AS failures,
         (SELECT count(*) FROM disks AS d WHERE d.entry <= f.exit AND f.exit <= d.exit) AS at_risk
  FROM disks AS f WHERE failed GROUP BY exit
)
SELECT age_hours, failures, at_risk,
       sum(failures / at_risk) OVER (ORDER BY age_hours) AS cumulative_hazard,
       exp(-sum(failures / at_risk) OVER (ORDER BY age_hours)) AS survival
FROM steps
