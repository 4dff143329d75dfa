WITH events AS (
  SELECT event_id, user_id, event_ts, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS kind
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) = 1
), steps AS (
  SELECT *, CASE WHEN lag(kind) OVER w <> 'purchase' AND event_ts <= lag(event_ts) OVER w + INTERVAL 30 MINUTE
    THEN 0 ELSE 1 END AS starts
  FROM events WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), parts AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS part FROM steps
), opened AS (
  SELECT *, count(*) FILTER (WHERE kind = 'add_to_cart') OVER (PARTITION BY user_id, part ORDER BY event_ts, event_id) AS adds
  FROM parts
)
SELECT arg_min(event_id, (event_ts, event_id)) AS start_event_id, user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
  count(*) FILTER (WHERE kind = 'error') AS n_errors, bool_or(kind = 'purchase') AS bought
FROM opened WHERE adds > 0 GROUP BY user_id, part
