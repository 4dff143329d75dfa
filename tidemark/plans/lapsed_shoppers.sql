-- Shoppers who ordered in 2023 but not in 2024 (UTC years).
SELECT shopper_id FROM shop_orders
WHERE shopper_id IS NOT NULL AND year(order_ts AT TIME ZONE 'UTC') = 2023
EXCEPT
SELECT shopper_id FROM shop_orders
WHERE shopper_id IS NOT NULL AND year(order_ts AT TIME ZONE 'UTC') = 2024
