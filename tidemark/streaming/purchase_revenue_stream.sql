-- Purchases and revenue per five-minute window over all clean purchase events.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM e)
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, CAST(count(*) AS BIGINT) AS n_purchases,
       sum(value) AS revenue
FROM ev WHERE event_type = 'purchase' GROUP BY 1
