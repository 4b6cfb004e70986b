-- Per model: distinct disks, events, failure events and distinct failed disks.
SELECT model, CAST(count(DISTINCT serial_number) AS BIGINT) AS disks,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE failure = 1) AS BIGINT) AS failures,
       CAST(count(DISTINCT serial_number) FILTER (WHERE failure = 1) AS BIGINT) AS failed_disks
FROM accepted GROUP BY model
