-- Failing clean events, one row per reason.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM e),
p AS (SELECT *, CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END AS ok FROM ev)
SELECT event_id, 'bad_type' AS reason, props FROM p
WHERE event_type IS NULL OR event_type NOT IN ('page_view', 'search', 'add_to_cart', 'purchase', 'login', 'error')
UNION ALL SELECT event_id, 'bad_props', props FROM p WHERE NOT coalesce(ok, false)
UNION ALL SELECT event_id, 'no_value', props FROM p WHERE event_type = 'purchase' AND value IS NULL
