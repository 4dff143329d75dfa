-- Clickstream purchase revenue per referrer and A/B variant.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
p AS (SELECT coalesce(CASE WHEN props_ok AND json_type(pj, '$.ref') = 'VARCHAR' THEN pj->>'$.ref' END, 'unknown') AS ref,
             coalesce(CASE WHEN props_ok AND json_type(pj, '$.ab') = 'VARCHAR' THEN pj->>'$.ab' END, 'unknown') AS ab,
             user_id, value
      FROM ev WHERE event_type = 'purchase')
SELECT ref, ab, CAST(count(*) AS BIGINT) AS n_purchases, CAST(count(DISTINCT user_id) AS BIGINT) AS n_buyers,
       sum(value) AS revenue
FROM p GROUP BY 1, 2
