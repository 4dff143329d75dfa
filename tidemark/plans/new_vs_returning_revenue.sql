-- Monthly revenue from first orders versus later orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
f AS (SELECT shopper_id, order_id, order_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY order_ts, order_id) AS rn
        FROM o WHERE shopper_id IS NOT NULL) WHERE rn = 1),
r AS (SELECT CAST(date_trunc('month', cl.ots) AS DATE) AS month,
             sum(CASE WHEN f.order_id IS NOT NULL THEN cl.revenue ELSE 0 END) AS new_revenue,
             sum(CASE WHEN f.order_id IS NULL THEN cl.revenue ELSE 0 END) AS returning_revenue
      FROM cl LEFT JOIN f USING (order_id) WHERE cl.shopper_id IS NOT NULL GROUP BY 1),
n AS (SELECT CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS c FROM f GROUP BY 1)
SELECT r.month, CAST(r.new_revenue AS DECIMAL(38,4)) AS new_revenue,
       CAST(r.returning_revenue AS DECIMAL(38,4)) AS returning_revenue,
       CAST(coalesce(n.c, 0) AS BIGINT) AS n_new_shoppers
FROM r LEFT JOIN n USING (month)
