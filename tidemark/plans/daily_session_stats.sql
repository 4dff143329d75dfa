-- Per day: known-user sessions, bounce rate and nearest-rank median length in seconds.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
s0 AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS prev FROM ev WHERE user_id IS NOT NULL),
s1 AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM s0),
sess AS (SELECT user_id, sid, min(event_ts) AS session_start, max(event_ts) AS session_end,
                count(*) AS n_events, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
         FROM s1 GROUP BY user_id, sid),
l AS (SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS day, n_events,
             (epoch_us(session_end) - epoch_us(session_start)) / 1000000.0 AS secs FROM sess)
SELECT day, CAST(count(*) AS BIGINT) AS n_sessions,
       CAST(count(*) FILTER (WHERE n_events = 1) AS DOUBLE) / count(*) AS bounce_rate,
       quantile_disc(secs, 0.5 ORDER BY secs) AS median_seconds
FROM l GROUP BY 1
