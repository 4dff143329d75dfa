-- Wide fact rows: counted lines of unambiguous orders with order, product and market attributes.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
uo AS (SELECT * REPLACE (lower(trim(status)) AS status) FROM o
       WHERE order_id IN (SELECT order_id FROM o GROUP BY 1 HAVING count(*) = 1))
SELECT cl.order_id, cl.line_no, uo.order_ts, uo.shopper_id, uo.status, uo.channel, uo.market_id, m.region_name,
       cl.product_id, p.brand, p.category, cl.quantity, cl.unit_price, cl.discount,
       CAST(cl.revenue AS DECIMAL(38,4)) AS revenue
FROM cl JOIN uo USING (order_id) LEFT JOIN markets m ON m.market_id = uo.market_id
LEFT JOIN products p ON p.product_id = cl.product_id
