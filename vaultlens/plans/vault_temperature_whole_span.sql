-- Temperature statistics per 23-day window shifted by 13 days (one window from 2023-04-01).
SELECT make_timestamp(epoch_us(ts) - (((epoch_us(ts) - 13 * 86400000000) % (23 * 86400000000))
                                      + 23 * 86400000000) % (23 * 86400000000)) AS window_start,
       vault_id, min(ts) AS first_ts, CAST(count(*) AS BIGINT) AS n,
       avg(temperature) AS mean, var_pop(temperature) AS variance,
       sqrt(var_pop(temperature)) AS stddev
FROM accepted
WHERE vault_id BETWEEN 1000 AND 1020 AND temperature IS NOT NULL AND temperature <> 0
GROUP BY ALL
