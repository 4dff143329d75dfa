-- Per UTC day and event type: events, users, anonymous events, value and malformed props.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2)
SELECT day, event_type, CAST(count(*) AS BIGINT) AS n_events, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_anonymous, sum(value) AS total_value,
       CAST(count(*) FILTER (WHERE NOT coalesce(props_ok, false)) AS BIGINT) AS n_bad_props
FROM ev GROUP BY 1, 2
