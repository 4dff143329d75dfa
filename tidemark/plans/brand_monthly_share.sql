-- Each brand's share of the month's revenue.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
b AS (SELECT CAST(date_trunc('month', cl.ots) AS DATE) AS month, p.brand, sum(cl.revenue) AS revenue
      FROM cl JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT month, brand, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM b
