-- The ten (day, vault) entries with most failures per UTC day.
WITH failed AS (
  SELECT * FROM accepted WHERE failure = 1
), pairs AS (
  SELECT DISTINCT day, vault_id, model, serial_number FROM failed
), texts AS (
  SELECT day, vault_id,
         string_agg(model || ', ' || serial_number, ', ' ORDER BY model, serial_number) AS pair_text
  FROM pairs GROUP BY day, vault_id
), entries AS (
  SELECT day, vault_id, CAST(count(*) AS BIGINT) AS failures, min(ts) AS first_ts,
         make_timestamp(epoch_us(CAST(day AS TIMESTAMP))
           - (((epoch_us(CAST(day AS TIMESTAMP)) - 0 * 86400000000) % (1 * 86400000000))
              + 1 * 86400000000) % (1 * 86400000000)) AS window_start
  FROM failed GROUP BY day, vault_id
), ranked AS (
  SELECT e.*, t.pair_text,
         row_number() OVER (PARTITION BY window_start ORDER BY failures DESC, day, vault_id) AS rnk,
         min(first_ts) OVER (PARTITION BY window_start) AS window_first_ts
  FROM entries e JOIN texts t USING (day, vault_id)
)
SELECT window_start, CAST(rnk AS INTEGER) AS rank, day, vault_id, failures,
       CAST(failures AS VARCHAR) || ' ([' || pair_text || '])' AS detail,
       window_first_ts AS first_ts
FROM ranked WHERE rnk <= 10
