-- Product pairs in at least 20 baskets: support, confidence and lift.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
b AS (SELECT DISTINCT order_id, product_id FROM cl),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_ab
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, CAST(p.n_ab AS BIGINT) AS n_ab,
       p.n_ab / CAST(n.n AS DOUBLE) AS support,
       p.n_ab / CAST(sa.c AS DOUBLE) AS confidence_ab,
       (p.n_ab / CAST(n.n AS DOUBLE)) / ((sa.c / CAST(n.n AS DOUBLE)) * (sb.c / CAST(n.n AS DOUBLE))) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b, n
