WITH r AS (
    SELECT max(snapshot_date) AS day FROM inventory_snapshots
), o AS (
    SELECT DISTINCT order_id, CAST(order_ts AS DATE) AS day FROM shop_orders
), l AS (
    SELECT DISTINCT order_id, line_no, product_id, quantity FROM order_lines WHERE quantity > 0
), sold AS (
    SELECT l.product_id, sum(l.quantity) / 28.0::DOUBLE AS daily
    FROM l JOIN o USING (order_id), r
    WHERE o.day BETWEEN r.day - 27 AND r.day GROUP BY 1
), s AS (
    SELECT product_id, max(snapshot_date) AS stock_date, arg_max(stock_units, snapshot_date) AS stock_units
    FROM inventory_snapshots WHERE stock_units IS NOT NULL GROUP BY 1
)
SELECT s.product_id, s.stock_date, greatest(s.stock_units, 0) AS stock_units,
       coalesce(sold.daily, 0)::DOUBLE AS daily_units,
       greatest(s.stock_units, 0) / nullif(coalesce(sold.daily, 0), 0) AS days_left
FROM s LEFT JOIN sold ON sold.product_id = s.product_id
