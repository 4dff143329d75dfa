WITH o AS (
    SELECT DISTINCT order_id, shopper_id, order_ts FROM shop_orders
), v AS (
    SELECT DISTINCT user_id, event_ts FROM web_events
    WHERE lower(trim(event_type)) = 'page_view' AND product_id IS NOT NULL AND user_id IS NOT NULL
), hit AS (
    SELECT DISTINCT o.order_id FROM o JOIN v ON v.user_id = o.shopper_id
        AND v.event_ts < o.order_ts AND v.event_ts >= o.order_ts - INTERVAL 24 HOUR
)
SELECT CAST(o.order_ts AS DATE) AS day,
       count(*) AS n_orders,
       count(hit.order_id) AS n_attributed,
       count(hit.order_id) / count(*)::DOUBLE AS share
FROM o LEFT JOIN hit ON hit.order_id = o.order_id
GROUP BY 1
