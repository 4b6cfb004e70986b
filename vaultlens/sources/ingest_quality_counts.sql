-- One status per CSV row and the number of rows per status.
WITH statuses AS (
  SELECT * FROM (VALUES ('accepted'), ('no_date'), ('too_short'), ('bad_timestamp'),
                        ('bad_number')) s(status)
), classified AS (
  SELECT CASE
      WHEN NOT coalesce(regexp_full_match(substr("date", 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND try_strptime(substr("date", 1, 10), '%Y-%m-%d') IS NOT NULL, false)
        THEN 'no_date'
      WHEN s194_temperature_celsius IS NULL OR s193_load_unload_cycle_count IS NULL
        OR s192_power_off_retract_count IS NULL OR s191_g_sense_error_rate IS NULL
        OR s190_airflow_temperature_cel IS NULL OR s189_high_fly_writes IS NULL
        OR s188_command_timeout IS NULL OR s187_reported_uncorrectable_errors IS NULL
        OR s183_sata_downshift_count IS NULL OR s174_unexpected_power_loss_count IS NULL
        OR s173_wear_leveling_count IS NULL OR s12_power_cycle_count IS NULL
        OR s10_spin_retry_count IS NULL OR s9_power_on_hours IS NULL
        OR s8_seek_time_performance IS NULL OR s7_seek_error_rate IS NULL
        OR s5_reallocated_sector_count IS NULL OR s4_start_stop_count IS NULL
        OR s3_spin_up_time IS NULL OR s2_throughput_performance IS NULL
        OR s1_read_error_rate IS NULL OR vault_id IS NULL OR failure IS NULL
        OR model IS NULL OR serial_number IS NULL
        THEN 'too_short'
      WHEN NOT coalesce(regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
                        AND try_strptime("date", '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL, false)
        THEN 'bad_timestamp'
      WHEN NOT coalesce(regexp_full_match(failure, '-?[0-9]+') AND TRY_CAST(failure AS INTEGER) IS NOT NULL, false)
        OR NOT coalesce(regexp_full_match(vault_id, '-?[0-9]+') AND TRY_CAST(vault_id AS INTEGER) IS NOT NULL, false)
        OR NOT (s9_power_on_hours = '' OR coalesce(
              regexp_full_match(s9_power_on_hours, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(s9_power_on_hours AS DOUBLE)), false))
        OR NOT (s194_temperature_celsius = '' OR coalesce(
              regexp_full_match(s194_temperature_celsius, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(s194_temperature_celsius AS DOUBLE)), false))
        THEN 'bad_number'
      ELSE 'accepted' END AS status
  FROM drive_day_rows
)
SELECT s.status, CAST(count(c.status) AS BIGINT) AS "rows"
FROM statuses s LEFT JOIN classified c ON c.status = s.status
GROUP BY s.status
