-- Weekly orders, revenue, active users, buyers and conversion.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
ow AS (SELECT CAST(date_trunc('week', order_ts AT TIME ZONE 'UTC') AS DATE) AS week, count(DISTINCT order_id) AS n_orders FROM o GROUP BY 1),
rw AS (SELECT CAST(date_trunc('week', ots) AS DATE) AS week, sum(revenue) AS revenue FROM cl GROUP BY 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM web_events) WHERE rn = 1),
uw AS (SELECT CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS DATE) AS week,
              count(DISTINCT user_id) AS n_users,
              count(DISTINCT user_id) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS n_buyers
       FROM e WHERE user_id IS NOT NULL GROUP BY 1),
wk AS (SELECT week FROM ow UNION SELECT week FROM rw UNION SELECT week FROM uw)
SELECT wk.week, CAST(coalesce(ow.n_orders, 0) AS BIGINT) AS n_orders,
       CAST(coalesce(rw.revenue, 0) AS DECIMAL(38,4)) AS revenue,
       CAST(coalesce(uw.n_users, 0) AS BIGINT) AS n_users, CAST(coalesce(uw.n_buyers, 0) AS BIGINT) AS n_buyers,
       CASE WHEN coalesce(uw.n_users, 0) > 0 THEN CAST(uw.n_buyers AS DOUBLE) / uw.n_users END AS conversion
FROM wk LEFT JOIN ow USING (week) LEFT JOIN rw USING (week) LEFT JOIN uw USING (week)
