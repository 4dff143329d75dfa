-- Clean orders: distinct rows, status normalised, unknown market / bad status / conflicting ids removed.
WITH o AS (SELECT DISTINCT order_id, shopper_id, market_id, order_ts, lower(trim(status)) AS status,
                  channel, currency, total_amount FROM shop_orders),
c AS (SELECT order_id FROM o GROUP BY 1 HAVING count(*) > 1)
SELECT o.* FROM o
WHERE o.market_id IN (SELECT market_id FROM markets)
  AND o.status IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')
  AND o.order_id NOT IN (SELECT order_id FROM c)
