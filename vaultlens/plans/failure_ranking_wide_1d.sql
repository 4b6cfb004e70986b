-- The 1-day failure ranking in the published wide layout: one row per window,
-- ranks 1-10 as (vault idN, failuresN) pairs, unused ranks 0 and ''.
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
           - epoch_us(CAST(day AS TIMESTAMP)) % (1 * 86400000000)) AS window_start
  FROM failed GROUP BY day, vault_id
), ranked AS (
  SELECT e.window_start, e.vault_id, e.first_ts,
         CAST(e.failures AS VARCHAR) || ' ([' || t.pair_text || '])' AS detail,
         row_number() OVER (PARTITION BY e.window_start ORDER BY e.failures DESC, e.day, e.vault_id) AS rnk
  FROM entries e JOIN texts t USING (day, vault_id)
)
SELECT window_start, strftime(min(first_ts), '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp",
       coalesce(max(vault_id) FILTER (WHERE rnk = 1), 0) AS "vault id1",
       coalesce(max(detail) FILTER (WHERE rnk = 1), '') AS "failures1 ([modelA, serialA, ...])",
       coalesce(max(vault_id) FILTER (WHERE rnk = 2), 0) AS "vault id2",
       coalesce(max(detail) FILTER (WHERE rnk = 2), '') AS "failures2 ([modelA, serialA, ...])",
       coalesce(max(vault_id) FILTER (WHERE rnk = 3), 0) AS "vault id3",
       coalesce(max(detail) FILTER (WHERE rnk = 3), '') AS "failures3 ([modelA, serialA, ...])",
       coalesce(max(vault_id) FILTER (WHERE rnk = 4), 0) AS "vault id4",
       coalesce(max(detail) FILTER (WHERE rnk = 4), '') AS "failures4 ([modelA, serialA, ...])",
       coalesce(max(vault_id) FILTER (WHERE rnk = 5), 0) AS "vault id5",
       coalesce(max(detail) FILTER (WHERE rnk = 5), '') AS "failures5 ([modelA, serialA, ...])",
       coalesce(max(vault_id) FILTER (WHERE rnk = 6), 0) AS "vault id6",
       coalesce(max(detail) FILTER (WHERE rnk = 6), '') AS "failures6 ([modelA, serialA, ...])",
       coalesce(max(vault_id) FILTER (WHERE rnk = 7), 0) AS "vault id7",
       coalesce(max(detail) FILTER (WHERE rnk = 7), '') AS "failures7 ([modelA, serialA, ...])",
       coalesce(max(vault_id) FILTER (WHERE rnk = 8), 0) AS "vault id8",
       coalesce(max(detail) FILTER (WHERE rnk = 8), '') AS "failures8 ([modelA, serialA, ...])",
       coalesce(max(vault_id) FILTER (WHERE rnk = 9), 0) AS "vault id9",
       coalesce(max(detail) FILTER (WHERE rnk = 9), '') AS "failures9 ([modelA, serialA, ...])",
       coalesce(max(vault_id) FILTER (WHERE rnk = 10), 0) AS "vault id10",
       coalesce(max(detail) FILTER (WHERE rnk = 10), '') AS "failures10 ([modelA, serialA, ...])"
FROM ranked GROUP BY window_start
