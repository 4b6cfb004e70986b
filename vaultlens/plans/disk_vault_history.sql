-- Stays per disk: runs of event times in one vault; the later of two neighbouring stays ends the earlier.
WITH times AS (
  SELECT serial_number, ts, min(vault_id) AS vault_id FROM accepted GROUP BY ALL
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY ts)
            - row_number() OVER (PARTITION BY serial_number, vault_id ORDER BY ts) AS run FROM times
), starts AS (
  SELECT serial_number, vault_id, min(ts) AS valid_from FROM runs GROUP BY serial_number, vault_id, run
), stays AS (
  SELECT serial_number, CAST(row_number() OVER w AS INTEGER) AS stay, vault_id, valid_from,
         lead(valid_from) OVER w AS valid_to
  FROM starts WINDOW w AS (PARTITION BY serial_number ORDER BY valid_from)
)
SELECT s.*, count(*) AS events, count(*) FILTER (a.failure = 1) AS failures
FROM stays s JOIN accepted a ON a.serial_number = s.serial_number AND a.ts >= s.valid_from
                            AND (s.valid_to IS NULL OR a.ts < s.valid_to)
GROUP BY ALL
