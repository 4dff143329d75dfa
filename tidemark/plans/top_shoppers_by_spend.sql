-- The 100 shoppers with the highest counted revenue.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
s AS (SELECT shopper_id, count(DISTINCT order_id) AS n_orders, sum(revenue) AS revenue
      FROM cl WHERE shopper_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, shopper_id) AS rk FROM s)
SELECT CAST(rk AS INTEGER) AS rank, shopper_id, CAST(n_orders AS BIGINT) AS n_orders,
       CAST(revenue AS DECIMAL(38,4)) AS revenue
FROM r WHERE rk <= 100
