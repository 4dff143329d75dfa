-- Purchase conversion per A/B variant with a two-proportion z statistic.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
v AS (SELECT user_id, ab FROM (
        SELECT user_id, pj->>'$.ab' AS ab,
               row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS rn
        FROM ev WHERE user_id IS NOT NULL AND props_ok AND json_type(pj, '$.ab') = 'VARCHAR') WHERE rn = 1),
b AS (SELECT DISTINCT user_id FROM ev WHERE user_id IS NOT NULL AND event_type = 'purchase'),
g AS (SELECT v.ab AS variant, count(*) AS n, count(b.user_id) AS k FROM v LEFT JOIN b USING (user_id) GROUP BY 1),
t AS (SELECT sum(n) AS n_all, sum(k) AS k_all, count(*) AS n_var FROM g)
SELECT variant, CAST(n AS BIGINT) AS n_users, CAST(k AS BIGINT) AS n_buyers, CAST(k AS DOUBLE) / n AS rate,
       CASE WHEN n_var = 2 THEN
         (CAST(k AS DOUBLE) / n - CAST(k_all - k AS DOUBLE) / (n_all - n))
         / sqrt((CAST(k_all AS DOUBLE) / n_all) * (1 - CAST(k_all AS DOUBLE) / n_all) * (1.0 / n + 1.0 / (n_all - n)))
       END AS z
FROM g, t
