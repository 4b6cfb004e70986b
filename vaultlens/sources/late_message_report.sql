-- Accepted telemetry messages whose 1-day window had already closed on arrival:
-- some earlier accepted message (by msg_ts, partition, offset) had a later-or-equal
-- event time than the window's end.
WITH accepted_messages AS (
  SELECT "partition", "offset", msg_ts, ts FROM decoded WHERE reason IS NULL
), clocked AS (
  SELECT *, max(ts) OVER (ORDER BY msg_ts, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % 86400000000) AS window_start
  FROM accepted_messages
)
SELECT "partition", "offset", ts, window_start, high_ts,
       CAST(floor((epoch_us(high_ts) - epoch_us(window_start) - 86400000000) / 1000000) AS BIGINT)
         AS lateness_seconds
FROM clocked
WHERE high_ts >= window_start + INTERVAL 1 DAY
