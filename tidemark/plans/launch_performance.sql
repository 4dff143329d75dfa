-- Units and revenue per product in its first 30 days after launch.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
e AS (SELECT p.product_id, sum(cl.quantity) AS units, sum(cl.revenue) AS revenue
      FROM cl JOIN products p USING (product_id)
      WHERE cl.ots >= CAST(p.launched_on AS TIMESTAMP) AND cl.ots < CAST(p.launched_on AS TIMESTAMP) + INTERVAL 30 DAY
      GROUP BY 1)
SELECT p.product_id, p.launched_on, CAST(coalesce(e.units, 0) AS BIGINT) AS units,
       CAST(coalesce(e.revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM products p LEFT JOIN e USING (product_id)
