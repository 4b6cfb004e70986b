-- Every (day, vault) with failures: count, distinct disks, detail text, earliest failure.
WITH failed AS (
  SELECT * FROM accepted WHERE failure = 1
), pairs AS (
  SELECT DISTINCT day, vault_id, model, serial_number FROM failed
), texts AS (
  SELECT day, vault_id, CAST(count(*) AS BIGINT) AS disks,
         string_agg(model || ', ' || serial_number, ', ' ORDER BY model, serial_number) AS pair_text
  FROM pairs GROUP BY day, vault_id
), entries AS (
  SELECT day, vault_id, CAST(count(*) AS BIGINT) AS failures, min(ts) AS first_ts
  FROM failed GROUP BY day, vault_id
)
SELECT e.day, e.vault_id, e.failures, t.disks,
       CAST(e.failures AS VARCHAR) || ' ([' || t.pair_text || '])' AS detail, e.first_ts
FROM entries e JOIN texts t USING (day, vault_id)
