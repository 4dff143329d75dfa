-- Typed fields of each event's JSON props.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2)
SELECT event_id, coalesce(props_ok, false) AS props_ok,
       CASE WHEN props_ok AND json_type(pj, '$.ref') = 'VARCHAR' THEN pj->>'$.ref' END AS ref,
       CASE WHEN props_ok AND json_type(pj, '$.pos') IN ('BIGINT', 'UBIGINT') THEN CAST(pj->>'$.pos' AS INTEGER) END AS pos,
       CASE WHEN props_ok AND json_type(pj, '$.ab') = 'VARCHAR' THEN pj->>'$.ab' END AS ab,
       CASE WHEN props_ok AND json_type(pj, '$.cart') = 'ARRAY' THEN CAST(json_extract(pj, '$.cart') AS BIGINT[]) END AS cart
FROM ev
