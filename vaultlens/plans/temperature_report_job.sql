-- The vault temperature results at 1, 3 and 23 days, keyed by horizon.
SELECT 1 AS horizon_days, window_start, vault_id, first_ts, n, mean, variance, stddev FROM (
SELECT make_timestamp(epoch_us(ts) - (((epoch_us(ts) - 0 * 86400000000) % (1 * 86400000000))
                                      + 1 * 86400000000) % (1 * 86400000000)) AS window_start,
       vault_id, min(ts) AS first_ts, CAST(count(*) AS BIGINT) AS n,
       avg(temperature) AS mean, var_pop(temperature) AS variance,
       sqrt(var_pop(temperature)) AS stddev
FROM accepted
WHERE vault_id BETWEEN 1000 AND 1020 AND temperature IS NOT NULL AND temperature <> 0
GROUP BY ALL
) AS h1
UNION ALL
SELECT 3 AS horizon_days, window_start, vault_id, first_ts, n, mean, variance, stddev FROM (
SELECT make_timestamp(epoch_us(ts) - (((epoch_us(ts) - 0 * 86400000000) % (3 * 86400000000))
                                      + 3 * 86400000000) % (3 * 86400000000)) AS window_start,
       vault_id, min(ts) AS first_ts, CAST(count(*) AS BIGINT) AS n,
       avg(temperature) AS mean, var_pop(temperature) AS variance,
       sqrt(var_pop(temperature)) AS stddev
FROM accepted
WHERE vault_id BETWEEN 1000 AND 1020 AND temperature IS NOT NULL AND temperature <> 0
GROUP BY ALL
) AS h3
UNION ALL
SELECT 23 AS horizon_days, window_start, vault_id, first_ts, n, mean, variance, stddev FROM (
SELECT make_timestamp(epoch_us(ts) - (((epoch_us(ts) - 0 * 86400000000) % (23 * 86400000000))
                                      + 23 * 86400000000) % (23 * 86400000000)) AS window_start,
       vault_id, min(ts) AS first_ts, CAST(count(*) AS BIGINT) AS n,
       avg(temperature) AS mean, var_pop(temperature) AS variance,
       sqrt(var_pop(temperature)) AS stddev
FROM accepted
WHERE vault_id BETWEEN 1000 AND 1020 AND temperature IS NOT NULL AND temperature <> 0
GROUP BY ALL
) AS h23
