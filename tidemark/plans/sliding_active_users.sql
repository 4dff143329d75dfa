-- Distinct known users and events in one-hour windows sliding every 15 minutes.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
q AS (SELECT time_bucket(INTERVAL 15 MINUTE, event_ts AT TIME ZONE 'UTC') AS qs, user_id FROM ev WHERE user_id IS NOT NULL),
w AS (SELECT qs - INTERVAL (15 * i) MINUTE AS window_start, user_id FROM q, range(4) t(i))
SELECT timezone('UTC', window_start) AS window_start, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(*) AS BIGINT) AS n_events
FROM w GROUP BY 1
