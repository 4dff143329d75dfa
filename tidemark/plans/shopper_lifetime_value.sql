-- First/last order, orders, revenue and average order value per shopper.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
a AS (SELECT shopper_id, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
             count(DISTINCT order_id) AS n_orders FROM o WHERE shopper_id IS NOT NULL GROUP BY 1),
s AS (SELECT shopper_id, count(DISTINCT order_id) AS sold, sum(revenue) AS revenue
      FROM cl WHERE shopper_id IS NOT NULL GROUP BY 1),
ids AS (SELECT DISTINCT shopper_id FROM shoppers)
SELECT ids.shopper_id, a.first_order_ts, a.last_order_ts,
       CAST(coalesce(a.n_orders, 0) AS BIGINT) AS n_orders,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(38,4)) AS revenue,
       CAST(s.revenue AS DOUBLE) / CAST(s.sold AS DOUBLE) AS avg_order_value
FROM ids LEFT JOIN a USING (shopper_id) LEFT JOIN s USING (shopper_id)
