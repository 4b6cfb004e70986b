-- Per UTC day and vault 1090-1120: disks, exact extent and exact mid-rank quartiles of per-disk largest hours.
-- A distinct value v with k copies, c values being at most v, sits at c - k/2;
-- quantile q interpolates between the positions around q*n, clamped at the ends.
WITH disks AS (
  SELECT make_timestamp(epoch_us(ts) - (((epoch_us(ts) - 0 * 86400000000) % (1 * 86400000000))
                                        + 1 * 86400000000) % (1 * 86400000000)) AS window_start,
         vault_id, serial_number, min(ts) AS first_ts, max(coalesce(power_on_hours, 0.0)) AS v
  FROM accepted WHERE vault_id BETWEEN 1090 AND 1120
  GROUP BY ALL
), groups AS (
  SELECT window_start, vault_id, min(first_ts) AS first_ts, CAST(count(*) AS BIGINT) AS n,
         min(v) AS min_hours, max(v) AS max_hours
  FROM disks GROUP BY ALL
), distinct_values AS (
  SELECT window_start, vault_id, v, count(*) AS k FROM disks GROUP BY ALL
), positions AS (
  SELECT window_start, vault_id, v,
         sum(k) OVER (PARTITION BY window_start, vault_id ORDER BY v) - k / 2.0 AS pos
  FROM distinct_values
), targets AS (
  SELECT g.*, q.q, q.name, g.n * q.q AS t
  FROM groups g CROSS JOIN (VALUES (0.25, 'p25'), (0.5, 'p50'), (0.75, 'p75')) q(q, name)
), bracket AS (
  SELECT t.window_start, t.vault_id, t.name, t.t,
         arg_max(p.v, p.pos) FILTER (WHERE p.pos <= t.t) AS lo_v,
         max(p.pos) FILTER (WHERE p.pos <= t.t) AS lo_pos,
         arg_min(p.v, p.pos) FILTER (WHERE p.pos >= t.t) AS hi_v,
         min(p.pos) FILTER (WHERE p.pos >= t.t) AS hi_pos
  FROM targets t JOIN positions p USING (window_start, vault_id)
  GROUP BY ALL
), quantiles AS (
  SELECT window_start, vault_id, name,
         CASE WHEN lo_pos IS NULL THEN hi_v
              WHEN hi_pos IS NULL THEN lo_v
              WHEN hi_pos = lo_pos THEN lo_v
              ELSE lo_v + (t - lo_pos) * (hi_v - lo_v) / (hi_pos - lo_pos) END AS value
  FROM bracket
)
SELECT g.window_start, g.vault_id, g.first_ts, g.n, g.min_hours,
       (SELECT value FROM quantiles x WHERE x.window_start = g.window_start
          AND x.vault_id = g.vault_id AND x.name = 'p25') AS p25,
       (SELECT value FROM quantiles x WHERE x.window_start = g.window_start
          AND x.vault_id = g.vault_id AND x.name = 'p50') AS p50,
       (SELECT value FROM quantiles x WHERE x.window_start = g.window_start
          AND x.vault_id = g.vault_id AND x.name = 'p75') AS p75,
       g.max_hours
FROM groups g
