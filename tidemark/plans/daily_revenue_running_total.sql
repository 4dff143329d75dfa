-- Daily revenue per market with a month-to-date running total.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
d AS (SELECT market_id, CAST(ots AS DATE) AS day, sum(revenue) AS revenue FROM cl GROUP BY 1, 2)
SELECT market_id, day, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY market_id, date_trunc('month', day) ORDER BY day) AS DECIMAL(38,4)) AS month_to_date
FROM d
