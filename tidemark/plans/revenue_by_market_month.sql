-- Revenue, orders and lines per market and UTC month.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL)
SELECT cl.market_id, m.market_code, CAST(date_trunc('month', cl.ots) AS DATE) AS month,
       CAST(count(DISTINCT cl.order_id) AS BIGINT) AS n_orders, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(cl.revenue) AS DECIMAL(38,4)) AS revenue
FROM cl LEFT JOIN markets m USING (market_id)
GROUP BY 1, 2, 3
