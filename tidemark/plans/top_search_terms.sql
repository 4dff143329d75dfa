-- The 20 most frequent normalised search terms per UTC day.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
t AS (SELECT day, user_id,
             nfc_normalize(lower(trim(url_decode(regexp_extract(page_url, '[?&]q=([^&#]*)', 1))))) AS term
      FROM ev WHERE event_type = 'search'),
c AS (SELECT day, term, count(*) AS n, count(DISTINCT user_id) AS u FROM t WHERE term <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, term) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, term, CAST(n AS BIGINT) AS n_searches, CAST(u AS BIGINT) AS n_users
FROM r WHERE rk <= 20
