-- Users linked through shared devices: smallest user id and size of each connected component.
WITH RECURSIVE pairs AS (SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id IS NOT NULL),
edges AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM pairs a JOIN pairs b USING (device_id)),
reach(u, v) AS (SELECT u, v FROM edges UNION SELECT r.u, e.v FROM reach r JOIN edges e ON r.v = e.u)
SELECT u AS user_id, min(v) AS cluster_id, CAST(count(DISTINCT v) AS BIGINT) AS cluster_size
FROM reach GROUP BY u
