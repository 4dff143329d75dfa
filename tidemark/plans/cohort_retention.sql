-- Active users per first-seen date and days since.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
a AS (SELECT DISTINCT user_id, day FROM ev WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_date FROM a GROUP BY 1)
SELECT c.cohort_date, CAST(a.day - c.cohort_date AS INTEGER) AS day_offset, CAST(count(*) AS BIGINT) AS n_users
FROM a JOIN c USING (user_id) GROUP BY 1, 2
