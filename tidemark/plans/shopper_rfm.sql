-- Recency, frequency and spend per shopper as of 2025-04-01 00:00 UTC.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE shopper_id IS NOT NULL AND order_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
a AS (SELECT shopper_id, max(order_ts AT TIME ZONE 'UTC') AS last_ts,
             count(DISTINCT order_id) AS n_orders, sum(total_amount) AS spent
      FROM o GROUP BY 1),
ids AS (SELECT DISTINCT shopper_id FROM shoppers)
SELECT ids.shopper_id,
       CAST(DATE '2025-04-01' - CAST(a.last_ts AS DATE) AS INTEGER) AS days_since_last,
       CAST(coalesce(a.n_orders, 0) AS BIGINT) AS n_orders,
       CAST(coalesce(a.spent, 0) AS DECIMAL(22,2)) AS total_spent
FROM ids LEFT JOIN a USING (shopper_id)
