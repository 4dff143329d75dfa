-- Arrival delay profile per UTC event day.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
c AS (SELECT event_id, count(*) AS copies FROM web_events GROUP BY 1),
d AS (SELECT ev.day, epoch_us(ev.ingest_ts) - epoch_us(ev.event_ts) AS us, c.copies FROM ev JOIN c USING (event_id))
SELECT day, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE us > 300000000) AS BIGINT) AS n_over_5min,
       CAST(count(*) FILTER (WHERE us > 86400000000) AS BIGINT) AS n_over_1day,
       CAST(max(floor(us / 1000000)) AS BIGINT) AS max_delay_s,
       CAST(sum(copies - 1) AS BIGINT) AS n_repeats
FROM d GROUP BY 1
