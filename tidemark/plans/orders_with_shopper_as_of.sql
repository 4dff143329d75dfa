WITH o AS (
    SELECT DISTINCT order_id, shopper_id, order_ts FROM shop_orders
), v AS (
    SELECT DISTINCT shopper_id, segment, market_id, updated_ts FROM shoppers
)
SELECT o.order_id, o.shopper_id, o.order_ts, v.segment, v.market_id AS home_market_id,
       v.updated_ts AS version_ts
FROM o ASOF LEFT JOIN v ON o.shopper_id = v.shopper_id AND o.order_ts >= v.updated_ts
