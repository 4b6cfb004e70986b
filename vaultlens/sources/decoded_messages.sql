-- Telemetry messages decoded and validated in DuckDB, written independently of
-- the Spark decoder: a CTE named ``decoded`` over ``telemetry_messages`` with
-- the reason (null when valid) and the seven typed fields.
decoded AS (
  SELECT "partition", "offset", msg_ts, "value",
    CASE
      WHEN NOT is_arr THEN 'not_array'
      WHEN json_array_length("value") < 26 THEN 'too_short'
      WHEN ts IS NULL THEN 'bad_timestamp'
      WHEN failure IS NULL OR vault_id IS NULL
        OR (c12 <> '' AND power_on_hours IS NULL)
        OR (c25 <> '' AND temperature IS NULL) THEN 'bad_number'
    END AS reason,
    ts, serial_number, model, failure, vault_id, power_on_hours, temperature
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(c0, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
           THEN try_strptime(c0, '%Y-%m-%dT%H:%M:%S.%f') END AS ts,
      CASE WHEN regexp_full_match(c3, '-?[0-9]+') THEN TRY_CAST(c3 AS INTEGER) END AS failure,
      CASE WHEN regexp_full_match(c4, '-?[0-9]+') THEN TRY_CAST(c4 AS INTEGER) END AS vault_id,
      CASE WHEN regexp_full_match(c12, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(c12 AS DOUBLE)) THEN TRY_CAST(c12 AS DOUBLE) END AS power_on_hours,
      CASE WHEN regexp_full_match(c25, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(c25 AS DOUBLE)) THEN TRY_CAST(c25 AS DOUBLE) END AS temperature
    FROM (
      SELECT *,
        CASE WHEN is_arr THEN json_extract_string("value", '$[0]') END AS c0,
        CASE WHEN is_arr THEN json_extract_string("value", '$[1]') END AS serial_number,
        CASE WHEN is_arr THEN json_extract_string("value", '$[2]') END AS model,
        CASE WHEN is_arr THEN json_extract_string("value", '$[3]') END AS c3,
        CASE WHEN is_arr THEN json_extract_string("value", '$[4]') END AS c4,
        CASE WHEN is_arr THEN json_extract_string("value", '$[12]') END AS c12,
        CASE WHEN is_arr THEN json_extract_string("value", '$[25]') END AS c25
      FROM (
        SELECT *, coalesce(json_valid("value") AND json_type(CASE WHEN json_valid("value") THEN "value" END) = 'ARRAY', false) AS is_arr
        FROM telemetry_messages
      ) m
    ) c
  ) t
)
