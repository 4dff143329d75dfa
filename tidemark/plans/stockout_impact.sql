WITH o AS (
    SELECT DISTINCT order_id, order_ts FROM shop_orders
), l AS (
    SELECT DISTINCT order_id, line_no, product_id, quantity FROM order_lines WHERE quantity > 0
), sold AS (
    SELECT l.product_id, CAST(o.order_ts AS DATE) AS day, sum(l.quantity) AS units
    FROM l JOIN o USING (order_id) GROUP BY 1, 2
), s AS (
    SELECT DISTINCT product_id, snapshot_date AS day, stock_units FROM inventory_snapshots
    WHERE stock_units IS NOT NULL
), d AS (
    SELECT s.product_id, s.day, s.stock_units, coalesce(sold.units, 0) AS units
    FROM s LEFT JOIN sold ON sold.product_id = s.product_id AND sold.day = s.day
), usual AS (
    SELECT product_id, day, lead(day) OVER w AS next_day,
           avg(units) OVER (PARTITION BY product_id ORDER BY day ROWS 27 PRECEDING) AS mean_units
    FROM d WHERE stock_units > 0
    WINDOW w AS (PARTITION BY product_id ORDER BY day)
)
SELECT d.product_id, d.day, CAST(d.units AS BIGINT) AS units_sold,
       u.mean_units AS expected_units,
       CASE WHEN u.mean_units IS NOT NULL THEN greatest(u.mean_units - d.units, 0) END AS lost_units
FROM d LEFT JOIN usual u
    ON u.product_id = d.product_id AND u.day < d.day AND (u.next_day IS NULL OR u.next_day > d.day)
WHERE d.stock_units <= 0
