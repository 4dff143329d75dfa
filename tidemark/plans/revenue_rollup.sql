-- Revenue and orders per market, per region and overall.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
x AS (SELECT cl.*, m.region_name, m.market_name FROM cl LEFT JOIN markets m USING (market_id))
SELECT 'market' AS level, region_name, market_id, market_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
FROM x GROUP BY region_name, market_id, market_name
UNION ALL
SELECT 'region', region_name, NULL, NULL, count(DISTINCT order_id), sum(revenue) FROM x GROUP BY region_name
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(DISTINCT order_id), sum(revenue) FROM x
