-- Each disk's largest power-on hours (missing read as 0) per 3-day window and vault.
SELECT make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 259200000000) + 259200000000) % 259200000000)
         AS window_start,
       vault_id, serial_number, min(ts) AS first_ts, CAST(count(*) AS BIGINT) AS readings,
       max(coalesce(power_on_hours, 0.0)) AS max_hours
FROM accepted GROUP BY ALL
