-- Rejected telemetry messages per arrival hour and reason.
SELECT date_trunc('hour', msg_ts) AS "hour", reason, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT "value") AS BIGINT) AS distinct_values
FROM decoded
WHERE reason IS NOT NULL
GROUP BY ALL
