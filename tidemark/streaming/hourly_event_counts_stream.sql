-- Events per type and UTC hour, counting only events whose first copy arrived before window end + 1 hour.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM e)
SELECT date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       event_type, CAST(count(*) AS BIGINT) AS n_events
FROM ev WHERE ingest_ts < date_trunc('hour', event_ts) + INTERVAL 2 HOUR
GROUP BY 1, 2, 3
