-- One health line per day and vault: events, disks, temperature, failures, hours.
SELECT day, vault_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT serial_number) AS BIGINT) AS disks,
       CAST(count(*) FILTER (WHERE temperature IS NOT NULL AND temperature <> 0) AS BIGINT) AS temp_n,
       avg(temperature) FILTER (WHERE temperature IS NOT NULL AND temperature <> 0) AS temp_mean,
       CAST(count(*) FILTER (WHERE failure = 1) AS BIGINT) AS failures,
       max(power_on_hours) AS max_hours
FROM accepted GROUP BY day, vault_id
