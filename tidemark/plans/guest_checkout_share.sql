-- Share of guest orders per channel and month.
WITH o AS (SELECT DISTINCT order_id, shopper_id, channel, order_ts FROM shop_orders)
SELECT coalesce(lower(trim(channel)), 'unknown') AS channel,
       CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE shopper_id IS NULL) AS BIGINT) AS n_guest,
       CAST(count(DISTINCT order_id) FILTER (WHERE shopper_id IS NULL) AS DOUBLE) / count(DISTINCT order_id) AS guest_share
FROM o GROUP BY 1, 2
