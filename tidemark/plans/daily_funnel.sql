-- Users per day reaching view, add-to-cart and purchase in order.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
k AS (SELECT user_id, day, event_type, event_ts FROM ev WHERE user_id IS NOT NULL),
s1 AS (SELECT user_id, day, min(event_ts) AS t FROM k WHERE event_type = 'page_view' GROUP BY 1, 2),
s2 AS (SELECT k.user_id, k.day, min(k.event_ts) AS t FROM k JOIN s1 USING (user_id, day)
       WHERE k.event_type = 'add_to_cart' AND k.event_ts > s1.t GROUP BY 1, 2),
s3 AS (SELECT k.user_id, k.day, min(k.event_ts) AS t FROM k JOIN s2 USING (user_id, day)
       WHERE k.event_type = 'purchase' AND k.event_ts > s2.t GROUP BY 1, 2),
days AS (SELECT DISTINCT day FROM s1),
steps AS (SELECT * FROM (VALUES (1, 'page_view'), (2, 'add_to_cart'), (3, 'purchase')) t(step, step_name)),
c AS (SELECT day, 1 AS step, count(*) AS n FROM s1 GROUP BY 1
      UNION ALL SELECT day, 2, count(*) FROM s2 GROUP BY 1
      UNION ALL SELECT day, 3, count(*) FROM s3 GROUP BY 1)
SELECT days.day, CAST(steps.step AS INTEGER) AS step, steps.step_name, CAST(coalesce(c.n, 0) AS BIGINT) AS n_users
FROM days CROSS JOIN steps LEFT JOIN c ON c.day = days.day AND c.step = steps.step
