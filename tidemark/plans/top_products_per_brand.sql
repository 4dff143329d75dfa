-- The three highest-revenue products of each brand.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
pr AS (SELECT p.brand, cl.product_id, sum(cl.revenue) AS revenue
       FROM cl JOIN products p USING (product_id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY revenue DESC, product_id) AS rk FROM pr)
SELECT brand, CAST(rk AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(38,4)) AS revenue
FROM r WHERE rk <= 3
