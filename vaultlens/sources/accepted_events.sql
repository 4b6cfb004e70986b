-- Accepted disk events of drive_day_rows, in DuckDB: the same validation
-- as the Spark ingest, written independently. Used as the common input of
-- the DuckDB statements of the batch queries.
accepted AS (
  SELECT
    ts, serial_number, model, failure_i AS failure, vault_i AS vault_id,
    hours AS power_on_hours, temp AS temperature, CAST(ts AS DATE) AS day
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
           THEN try_strptime("date", '%Y-%m-%dT%H:%M:%S.%f') END AS ts,
      CASE WHEN regexp_full_match(failure, '-?[0-9]+') THEN TRY_CAST(failure AS INTEGER) END AS failure_i,
      CASE WHEN regexp_full_match(vault_id, '-?[0-9]+') THEN TRY_CAST(vault_id AS INTEGER) END AS vault_i,
      CASE WHEN regexp_full_match(s9_power_on_hours, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(s9_power_on_hours AS DOUBLE) END AS hours,
      CASE WHEN regexp_full_match(s194_temperature_celsius, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(s194_temperature_celsius AS DOUBLE) END AS temp
    FROM drive_day_rows
    WHERE regexp_full_match(substr("date", 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(substr("date", 1, 10), '%Y-%m-%d') IS NOT NULL
      AND "date" IS NOT NULL AND serial_number IS NOT NULL AND model IS NOT NULL
      AND failure IS NOT NULL AND vault_id IS NOT NULL AND s1_read_error_rate IS NOT NULL
      AND s2_throughput_performance IS NOT NULL AND s3_spin_up_time IS NOT NULL
      AND s4_start_stop_count IS NOT NULL AND s5_reallocated_sector_count IS NOT NULL
      AND s7_seek_error_rate IS NOT NULL AND s8_seek_time_performance IS NOT NULL
      AND s9_power_on_hours IS NOT NULL AND s10_spin_retry_count IS NOT NULL
      AND s12_power_cycle_count IS NOT NULL AND s173_wear_leveling_count IS NOT NULL
      AND s174_unexpected_power_loss_count IS NOT NULL AND s183_sata_downshift_count IS NOT NULL
      AND s187_reported_uncorrectable_errors IS NOT NULL AND s188_command_timeout IS NOT NULL
      AND s189_high_fly_writes IS NOT NULL AND s190_airflow_temperature_cel IS NOT NULL
      AND s191_g_sense_error_rate IS NOT NULL AND s192_power_off_retract_count IS NOT NULL
      AND s193_load_unload_cycle_count IS NOT NULL AND s194_temperature_celsius IS NOT NULL
  ) t
  WHERE ts IS NOT NULL AND failure_i IS NOT NULL AND vault_i IS NOT NULL
    AND (s9_power_on_hours = '' OR (hours IS NOT NULL AND isfinite(hours)))
    AND (s194_temperature_celsius = '' OR (temp IS NOT NULL AND isfinite(temp)))
)
