-- Shipping delay per market and order month: count, nearest-rank p50 and p90 in hours.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines WHERE ship_ts IS NOT NULL),
d AS (SELECT o.market_id, CAST(date_trunc('month', o.order_ts AT TIME ZONE 'UTC') AS DATE) AS month,
             (epoch_us(l.ship_ts) - epoch_us(o.order_ts)) / 1000000.0 / 3600.0 AS h
      FROM l JOIN o USING (order_id))
SELECT market_id, month,
       CAST(count(*) FILTER (WHERE h >= 0) AS BIGINT) AS n_shipped,
       CAST(count(*) FILTER (WHERE h < 0) AS BIGINT) AS n_negative,
       quantile_disc(h, 0.5 ORDER BY h) FILTER (WHERE h >= 0) AS p50_hours,
       quantile_disc(h, 0.9 ORDER BY h) FILTER (WHERE h >= 0) AS p90_hours
FROM d GROUP BY 1, 2
