-- One row per event_id, earliest-arriving copy, event_type normalised.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM e)
SELECT event_id, user_id, device_id, event_type, event_ts, ingest_ts, page_url, product_id, value, props FROM ev
