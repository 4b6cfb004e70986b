-- Throughput and latency of every stored result message, per run and topic.
WITH starts AS (
  SELECT "key" AS run, min(msg_ts) AS run_start FROM result_messages GROUP BY "key"
), results AS (
  SELECT topic, "partition", "offset", msg_ts, "key" AS run
  FROM result_messages
  WHERE NOT starts_with(topic, 'm_')
    AND json_valid("value") AND json_type(CASE WHEN json_valid("value") THEN "value" END) = 'OBJECT'
), numbered AS (
  SELECT r.*, row_number() OVER (PARTITION BY run, topic ORDER BY "offset", "partition") AS rows_so_far,
         greatest((epoch_us(r.msg_ts) - epoch_us(s.run_start)) / 1e6, 1.0) AS elapsed
  FROM results r JOIN starts s USING (run)
)
SELECT topic, "partition", "offset", run, CAST(rows_so_far AS BIGINT) AS rows_so_far,
       rows_so_far / elapsed AS throughput, elapsed / rows_so_far AS latency
FROM numbered
