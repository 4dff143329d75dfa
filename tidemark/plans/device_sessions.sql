-- Sessions per device split at pauses over 30 minutes.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
s0 AS (SELECT *, lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS prev FROM ev),
s1 AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY device_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM s0)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       CAST(count(*) AS BIGINT) AS n_events, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       count(*) = 1 AS is_bounce
FROM s1 GROUP BY device_id, sid
