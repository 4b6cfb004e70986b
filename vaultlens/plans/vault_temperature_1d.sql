-- Temperature count, mean, population variance and stddev per UTC day and vault 1000-1020.
SELECT make_timestamp(epoch_us(ts) - (((epoch_us(ts) - 0 * 86400000000) % (1 * 86400000000))
                                      + 1 * 86400000000) % (1 * 86400000000)) AS window_start,
       vault_id, min(ts) AS first_ts, CAST(count(*) AS BIGINT) AS n,
       avg(temperature) AS mean, var_pop(temperature) AS variance,
       sqrt(var_pop(temperature)) AS stddev
FROM accepted
WHERE vault_id BETWEEN 1000 AND 1020 AND temperature IS NOT NULL AND temperature <> 0
GROUP BY ALL
