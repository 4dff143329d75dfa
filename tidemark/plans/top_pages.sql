-- The ten most viewed page paths per UTC day.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
c AS (SELECT day, regexp_extract(page_url, '^[^?#]*', 0) AS path, count(*) AS n, count(DISTINCT device_id) AS d
      FROM ev WHERE event_type = 'page_view' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, path) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, path, CAST(n AS BIGINT) AS n_views, CAST(d AS BIGINT) AS n_devices
FROM r WHERE rk <= 10
