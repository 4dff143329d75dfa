-- Orders per number of distinct products among counted lines.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
b AS (SELECT order_id, count(DISTINCT product_id) AS n FROM cl GROUP BY 1)
SELECT CAST(n AS INTEGER) AS n_products, CAST(count(*) AS BIGINT) AS n_orders FROM b GROUP BY 1
