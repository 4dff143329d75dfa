-- Revenue by category x channel with subtotals and total.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
x AS (SELECT coalesce(p.category, 'unknown') AS category, coalesce(cl.channel, 'unknown') AS channel, cl.revenue
      FROM cl LEFT JOIN products p USING (product_id))
SELECT category, channel, CAST(grouping(category, channel) AS INTEGER) AS level,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
FROM x GROUP BY CUBE (category, channel)
