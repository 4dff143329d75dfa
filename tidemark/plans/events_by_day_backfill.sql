-- Per UTC event day: events, late arrivals (ingested on a later day) and the latest ingest time.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM e)
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) > CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS n_late,
       max(ingest_ts) AS last_ingest_ts
FROM ev GROUP BY 1
