-- Market days more than 3 standard deviations off the previous 28 days.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         o.shopper_id, o.market_id, o.channel, o.order_ts,
         o.order_ts AT TIME ZONE 'UTC' AS ots,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
d AS (SELECT market_id, CAST(ots AS DATE) AS day, sum(revenue) AS revenue FROM cl GROUP BY 1, 2),
span AS (SELECT market_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
days AS (SELECT market_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
f AS (SELECT days.market_id, days.day, coalesce(CAST(d.revenue AS DOUBLE), 0.0) AS revenue
      FROM days LEFT JOIN d USING (market_id, day)),
w AS (SELECT *, count(*) OVER p AS n, avg(revenue) OVER p AS mean, stddev_samp(revenue) OVER p AS std
      FROM f WINDOW p AS (PARTITION BY market_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN std <> 0 THEN (revenue - mean) / std END AS z FROM w WHERE n = 28)
SELECT market_id, day, revenue, mean, std, z FROM z WHERE abs(z) > 3
