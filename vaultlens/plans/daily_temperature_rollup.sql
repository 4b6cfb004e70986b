-- Stored daily temperature results (q1_1) pooled into 3- and 23-day windows per run and vault.
WITH objects AS (
  SELECT DISTINCT "key", "value" FROM result_messages
  WHERE topic = 'q1_1' AND json_valid("value")
    AND json_type(CASE WHEN json_valid("value") THEN "value" END) = 'OBJECT'
), typed AS (
  SELECT "key" AS run,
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
), daily AS (
  SELECT * FROM typed
  WHERE ts IS NOT NULL AND vault_type IN ('BIGINT', 'UBIGINT')
    AND count_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND mean_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND var_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), tagged AS (
  SELECT d.*, h.horizon_days,
    make_timestamp(epoch_us(ts) - (epoch_us(ts) % (h.horizon_days * 86400000000))) AS window_start
  FROM daily d CROSS JOIN (VALUES (3), (23)) h(horizon_days)
), pooled AS (
  SELECT run, horizon_days, window_start, vault_id, min(ts) AS first_ts, sum(c) AS n,
         sum(c * m) / sum(c) AS mu
  FROM tagged GROUP BY ALL
)
SELECT p.run, CAST(p.horizon_days AS INTEGER) AS horizon_days, p.window_start, p.vault_id,
       p.first_ts, CAST(p.n AS BIGINT) AS n, p.mu AS mean,
       sum(t.c * (t.v + (t.m - p.mu) * (t.m - p.mu))) / p.n AS variance
FROM pooled p JOIN tagged t USING (run, horizon_days, window_start, vault_id)
GROUP BY p.run, p.horizon_days, p.window_start, p.vault_id, p.first_ts, p.n, p.mu
