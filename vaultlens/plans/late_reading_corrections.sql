WITH clocked AS (
  SELECT *, max(ts) OVER (ORDER BY msg_ts, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
  FROM decoded WHERE reason IS NULL
), placed AS (
  SELECT horizon_days, vault_id, temperature AS t,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % (horizon_days * 86400000000)) AS window_start,
         coalesce(epoch_us(high_ts) >= epoch_us(ts) - epoch_us(ts) % (horizon_days * 86400000000)
                                       + horizon_days * 86400000000, false) AS late
  FROM clocked, (VALUES (1), (3), (23)) AS horizons(horizon_days)
  WHERE vault_id BETWEEN 1000 AND 1020 AND temperature <> 0
)
SELECT horizon_days, window_start, vault_id, count(*) FILTER (late) AS late_n,
       count(*) FILTER (NOT late) AS published_n, avg(t) FILTER (NOT late) AS published_mean,
       var_pop(t) FILTER (NOT late) AS published_variance, count(*) AS n, avg(t) AS mean, var_pop(t) AS variance
FROM placed GROUP BY ALL HAVING count(*) FILTER (late) > 0
