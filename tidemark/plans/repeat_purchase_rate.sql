-- Per first-order month: new shoppers and those ordering again within 90 days.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE shopper_id IS NOT NULL),
f AS (SELECT shopper_id, min(order_ts) AS first_ts FROM o GROUP BY 1),
r AS (SELECT DISTINCT o.shopper_id FROM o JOIN f USING (shopper_id)
      WHERE o.order_ts > f.first_ts AND o.order_ts <= f.first_ts + INTERVAL 2160 HOUR)
SELECT CAST(date_trunc('month', f.first_ts AT TIME ZONE 'UTC') AS DATE) AS cohort_month,
       CAST(count(*) AS BIGINT) AS n_new, CAST(count(r.shopper_id) AS BIGINT) AS n_repeat,
       CAST(count(r.shopper_id) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS rate
FROM f LEFT JOIN r USING (shopper_id) GROUP BY 1
