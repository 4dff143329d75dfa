-- Accounts with over 30 events in a minute or over 1% of all events.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
tot AS (SELECT count(*) AS n FROM ev),
m AS (SELECT user_id, date_trunc('minute', event_ts) AS mi, count(*) AS c FROM ev WHERE user_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT user_id, sum(c) AS n_events, max(c) AS mx FROM m GROUP BY 1)
SELECT user_id, CAST(n_events AS BIGINT) AS n_events, CAST(mx AS BIGINT) AS max_per_minute,
       CAST(n_events AS DOUBLE) / tot.n AS share
FROM u, tot WHERE mx > 30 OR CAST(n_events AS DOUBLE) / tot.n > 0.01
