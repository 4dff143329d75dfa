-- Monthly revenue with one column per current shopper segment.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
cur AS (SELECT shopper_id, lower(trim(segment)) AS seg FROM (
          SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_ts DESC) AS rn
          FROM shoppers) WHERE rn = 1),
x AS (SELECT CAST(date_trunc('month', cl.ots) AS DATE) AS month,
             CASE WHEN cur.seg IN ('consumer', 'smb', 'enterprise', 'student', 'staff') THEN cur.seg ELSE 'other' END AS seg,
             cl.revenue
      FROM cl LEFT JOIN cur USING (shopper_id))
SELECT month,
  CAST(coalesce(sum(revenue) FILTER (WHERE seg = 'consumer'), 0) AS DECIMAL(38,4)) AS consumer,
  CAST(coalesce(sum(revenue) FILTER (WHERE seg = 'smb'), 0) AS DECIMAL(38,4)) AS smb,
  CAST(coalesce(sum(revenue) FILTER (WHERE seg = 'enterprise'), 0) AS DECIMAL(38,4)) AS enterprise,
  CAST(coalesce(sum(revenue) FILTER (WHERE seg = 'student'), 0) AS DECIMAL(38,4)) AS student,
  CAST(coalesce(sum(revenue) FILTER (WHERE seg = 'staff'), 0) AS DECIMAL(38,4)) AS staff,
  CAST(coalesce(sum(revenue) FILTER (WHERE seg = 'other'), 0) AS DECIMAL(38,4)) AS other
FROM x GROUP BY 1
