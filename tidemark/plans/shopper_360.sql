-- One profile row per current shopper.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_ts DESC) AS rn FROM shoppers) WHERE rn = 1),
no AS (SELECT shopper_id, count(DISTINCT order_id) AS n FROM o WHERE shopper_id IS NOT NULL GROUP BY 1),
rv AS (SELECT shopper_id, sum(revenue) AS revenue FROM cl WHERE shopper_id IS NOT NULL GROUP BY 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM web_events) WHERE rn = 1),
ev AS (SELECT user_id AS shopper_id, count(*) AS n, max(event_ts) AS last_ts FROM e WHERE user_id IS NOT NULL GROUP BY 1)
SELECT cur.shopper_id, lower(trim(cur.email)) AS email, cur.segment, m.market_code,
       CAST(coalesce(no.n, 0) AS BIGINT) AS n_orders, CAST(coalesce(rv.revenue, 0) AS DECIMAL(38,4)) AS revenue,
       CAST(coalesce(ev.n, 0) AS BIGINT) AS n_events, ev.last_ts AS last_event_ts
FROM cur LEFT JOIN markets m ON m.market_id = cur.market_id
LEFT JOIN no ON no.shopper_id = cur.shopper_id LEFT JOIN rv ON rv.shopper_id = cur.shopper_id
LEFT JOIN ev ON ev.shopper_id = cur.shopper_id
