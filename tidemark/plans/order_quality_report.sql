-- Rule-violation counts over the raw orders and lines.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
ot AS (SELECT order_id, min(order_ts) AS order_ts FROM o GROUP BY 1)
SELECT 'repeated_order_rows' AS rule, CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM o) AS BIGINT) AS n_rows
UNION ALL SELECT 'repeated_line_rows', (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM l)
UNION ALL SELECT 'conflicting_orders', (SELECT count(*) FROM (SELECT order_id FROM o GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'unknown_market', (SELECT count(*) FROM o WHERE market_id NOT IN (SELECT market_id FROM markets))
UNION ALL SELECT 'nonstandard_status', (SELECT count(*) FROM o WHERE status <> lower(trim(status)))
UNION ALL SELECT 'orphan_lines', (SELECT count(*) FROM l WHERE order_id NOT IN (SELECT order_id FROM o))
UNION ALL SELECT 'orders_without_lines', (SELECT count(DISTINCT order_id) FROM o WHERE order_id NOT IN (SELECT order_id FROM l))
UNION ALL SELECT 'nonpositive_quantity', (SELECT count(*) FROM l WHERE quantity <= 0)
UNION ALL SELECT 'missing_unit_price', (SELECT count(*) FROM l WHERE unit_price IS NULL)
UNION ALL SELECT 'shipped_before_order', (SELECT count(*) FROM l JOIN ot USING (order_id) WHERE l.ship_ts < ot.order_ts)
