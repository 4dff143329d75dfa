-- Known user-days with a cart add and no purchase.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2)
SELECT user_id, day, CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS n_cart_adds,
       max(event_ts) FILTER (WHERE event_type = 'add_to_cart') AS last_cart_ts
FROM ev WHERE user_id IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE event_type = 'add_to_cart') > 0
   AND count(*) FILTER (WHERE event_type = 'purchase') = 0
