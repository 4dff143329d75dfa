-- Share of error events per UTC hour.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2)
SELECT date_trunc('hour', event_ts) AS hour, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE event_type = 'error') AS BIGINT) AS n_errors,
       CAST(count(*) FILTER (WHERE event_type = 'error') AS DOUBLE) / count(*) AS error_rate
FROM ev GROUP BY 1
