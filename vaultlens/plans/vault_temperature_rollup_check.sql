-- Stored daily temperature results (q1_1) pooled to 3 days, next to the stored
-- 3-day results (q1_3) of the same run, per window and vault.
WITH objects AS (
  SELECT DISTINCT topic, "key", "value" FROM result_messages
  WHERE topic IN ('q1_1', 'q1_3') AND json_valid("value")
    AND json_type(CASE WHEN json_valid("value") THEN "value" END) = 'OBJECT'
), typed AS (
  SELECT topic, "key" AS run,
    CASE WHEN regexp_full_match(json_extract_string("value", '$.timestamp'),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
              AND json_type("value", '$.timestamp') = 'VARCHAR'
         THEN try_strptime(json_extract_string("value", '$.timestamp'), '%Y-%m-%dT%H:%M:%S.%f') END AS ts,
    json_type("value", '$.vault_id') AS vault_type,
    json_type("value", '$.count') AS count_type,
    json_type("value", '$.mean_s194') AS mean_type,
    json_type("value", '$.stddev_s194') AS var_type,
    TRY_CAST(json_extract("value", '$.vault_id') AS INTEGER) AS vault_id,
    CAST(json_extract("value", '$.count') AS DOUBLE) AS c,
    CAST(json_extract("value", '$.mean_s194') AS DOUBLE) AS m,
    CAST(json_extract("value", '$.stddev_s194') AS DOUBLE) AS v
  FROM objects
), results AS (
  SELECT *, make_timestamp(epoch_us(ts) - (epoch_us(ts) % (3 * 86400000000))) AS window_start
  FROM typed
  WHERE ts IS NOT NULL AND vault_type IN ('BIGINT', 'UBIGINT')
    AND count_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND mean_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND var_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), pooled_mean AS (
  SELECT run, window_start, vault_id, sum(c) AS n, sum(c * m) / sum(c) AS mu
  FROM results WHERE topic = 'q1_1' GROUP BY ALL
), pooled AS (
  SELECT p.run, p.window_start, p.vault_id, CAST(p.n AS BIGINT) AS pooled_n, p.mu AS pooled_mean,
         sum(r.c * (r.v + (r.m - p.mu) * (r.m - p.mu))) / p.n AS pooled_variance
  FROM pooled_mean p JOIN results r
    ON r.topic = 'q1_1' AND r.run = p.run AND r.window_start = p.window_start AND r.vault_id = p.vault_id
  GROUP BY p.run, p.window_start, p.vault_id, p.n, p.mu
), stored AS (
  SELECT run, window_start, vault_id, CAST(c AS BIGINT) AS stored_n, m AS stored_mean,
         v AS stored_variance
  FROM results WHERE topic = 'q1_3'
)
SELECT coalesce(p.run, s.run) AS run, coalesce(p.window_start, s.window_start) AS window_start,
       coalesce(p.vault_id, s.vault_id) AS vault_id, p.pooled_n, s.stored_n,
       p.pooled_mean, s.stored_mean, p.pooled_variance, s.stored_variance,
       coalesce(p.pooled_n = s.stored_n
         AND abs(p.pooled_mean - s.stored_mean)
             <= 0.001 * greatest(abs(p.pooled_mean), abs(s.stored_mean))
         AND abs(p.pooled_variance - s.stored_variance)
             <= 0.001 * greatest(abs(p.pooled_variance), abs(s.stored_variance)), false) AS agrees
FROM pooled p FULL OUTER JOIN stored s
  ON p.run = s.run AND p.window_start = s.window_start AND p.vault_id = s.vault_id
