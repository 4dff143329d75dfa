-- Active buyers per first-order month and months elapsed.
WITH a AS (SELECT DISTINCT shopper_id, CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month
           FROM shop_orders WHERE shopper_id IS NOT NULL),
c AS (SELECT shopper_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
       CAST(count(DISTINCT a.shopper_id) AS BIGINT) AS n_active, CAST(max(s.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN c USING (shopper_id) JOIN s USING (cohort_month) GROUP BY 1, 2
