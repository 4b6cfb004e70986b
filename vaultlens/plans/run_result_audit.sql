WITH objects AS MATERIALIZED (
  SELECT key AS run, substr(topic, 1, 2) AS question, "offset", TRY_CAST(value AS JSON) AS v,
         CASE substr(topic, 4) WHEN '1' THEN 1 WHEN '3' THEN 3 ELSE 23 END AS days
  FROM archived_results WHERE json_valid(value) AND value LIKE '{%'
), results AS (
  SELECT run, question, days, "offset", v,
         date_diff('day', DATE '1970-01-01', CAST(coalesce(v ->> 'timestamp', v ->> 'ts') AS DATE)) AS day,
         CASE question WHEN 'q2' THEN 0 ELSE CAST(v ->> 'vault_id' AS INTEGER) END AS vault_id
  FROM objects
), latest AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY run, question, days, day // days, vault_id ORDER BY "offset" DESC) = 1
), figures AS (
  SELECT run, question, days, day, vault_id, CAST(v ->> 'count' AS BIGINT) AS figure FROM latest WHERE question = 'q1'
  UNION ALL
  SELECT run, question, days, day, vault_id, CAST(v ->> 'max' AS BIGINT) FROM latest WHERE question = 'q3'
  UNION ALL
  SELECT run, question, days, day, vault_id,
         TRY_CAST(regexp_extract(v ->> ('failures' || i || ' ([modelA, serialA, ...])'), '^[0-9]+') AS BIGINT)
  FROM latest, range(1, 11) AS ranks(i) WHERE question = 'q2'
), placed AS (
  SELECT run, question, horizon_days, day // horizon_days * horizon_days AS first_day, vault_id, days = 1 AS daily,
         figure, row_number() OVER (PARTITION BY run, question, horizon_days, day // horizon_days, vault_id, days = 1
                                    ORDER BY figure DESC NULLS LAST) AS place
  FROM figures JOIN (VALUES (3), (23)) AS horizons(horizon_days) ON days IN (1, horizon_days)
), sides AS (
  SELECT run, question, horizon_days, first_day, vault_id, daily,
         CAST(CASE question WHEN 'q3' THEN max(figure) WHEN 'q1' THEN sum(figure)
              ELSE coalesce(sum(figure) FILTER (place <= 10), 0) END AS BIGINT) AS figure
  FROM placed GROUP BY run, question, horizon_days, first_day, vault_id, daily
), compared AS (
  SELECT run, question, horizon_days, first_day, vault_id,
         max(figure) FILTER (daily) AS daily_figure, max(figure) FILTER (NOT daily) AS stored_figure
  FROM sides GROUP BY run, question, horizon_days, first_day, vault_id
)
SELECT run, question, horizon_days, CAST(DATE '1970-01-01' + CAST(first_day AS INTEGER) AS TIMESTAMP) AS window_start,
       vault_id, daily_figure, stored_figure,
       CASE WHEN stored_figure IS NULL THEN 'missing' WHEN daily_figure IS NULL THEN 'orphan'
            WHEN daily_figure = stored_figure THEN 'agrees' ELSE 'differs' END AS status
FROM compared
