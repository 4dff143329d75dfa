-- A cart is a run of cart adds without a purchase or a pause of over two hours between them.
WITH first_copies AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) = 1
), counted AS (
  SELECT event_id, user_id, event_ts, product_id, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS kind
  FROM first_copies
  WHERE user_id IS NOT NULL AND ingest_ts <= event_ts + INTERVAL 1 HOUR
    AND lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('add_to_cart', 'purchase')
), steps AS (
  SELECT *, lag(kind) OVER w AS before_kind, lag(event_ts) OVER w AS before_ts
  FROM counted WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), runs AS (
  SELECT *, sum(CASE WHEN before_kind = 'add_to_cart' AND event_ts <= before_ts + INTERVAL 2 HOUR THEN 0 ELSE 1 END)
    OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS run
  FROM steps
)
SELECT user_id, min(event_ts) AS cart_start, max(event_ts) + INTERVAL 2 HOUR AS reminder_ts,
  coalesce(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []::BIGINT[]) AS product_ids
FROM runs GROUP BY user_id, run HAVING count(*) FILTER (WHERE kind = 'purchase') = 0
