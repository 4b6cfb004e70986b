-- Daily temperature statistics per drive model (readings present and not 0).
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 86400000000) AS window_start,
       model, min(ts) AS first_ts, CAST(count(*) AS BIGINT) AS n,
       avg(temperature) AS mean, var_pop(temperature) AS variance,
       sqrt(var_pop(temperature)) AS stddev
FROM accepted
WHERE temperature IS NOT NULL AND temperature <> 0
GROUP BY ALL
