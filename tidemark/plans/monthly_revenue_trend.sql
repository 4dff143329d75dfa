-- Monthly revenue per current shopper segment, zero-filled, with change and trailing 3 months.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
cur AS (SELECT shopper_id, segment FROM (
          SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_ts DESC) AS rn
          FROM shoppers) WHERE rn = 1),
seg AS (
  SELECT CASE WHEN cl.shopper_id IS NULL THEN 'guest'
              WHEN cur.segment IS NULL THEN 'unknown' ELSE cur.segment END AS segment,
         CAST(date_trunc('month', cl.ots) AS DATE) AS month, cl.revenue
  FROM cl LEFT JOIN cur USING (shopper_id)),
m AS (SELECT segment, month, sum(revenue) AS revenue FROM seg GROUP BY 1, 2),
span AS (SELECT segment, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
months AS (SELECT segment, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
f AS (SELECT months.segment, months.month, coalesce(m.revenue, 0) AS revenue
      FROM months LEFT JOIN m USING (segment, month))
SELECT segment, month, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY segment ORDER BY month) AS DECIMAL(38,4)) AS change,
       CAST(sum(revenue) OVER (PARTITION BY segment ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS trailing_3m
FROM f
