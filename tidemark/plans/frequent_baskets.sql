-- Sets of three or more products in at least five baskets, by listing every subset of every basket.
WITH RECURSIVE b AS (
  SELECT DISTINCT order_id, product_id FROM order_lines
  WHERE quantity > 0 AND unit_price IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders)),
f AS (SELECT * FROM b WHERE product_id IN (SELECT product_id FROM b GROUP BY 1 HAVING count(*) >= 5)),
s AS (
  SELECT order_id, [product_id] AS product_ids, product_id AS last FROM f
  UNION ALL
  SELECT s.order_id, list_append(s.product_ids, f.product_id), f.product_id
  FROM s JOIN f ON f.order_id = s.order_id AND f.product_id > s.last)
SELECT product_ids, CAST(len(product_ids) AS INTEGER) AS n_products, count(*) AS n_baskets,
       count(*) / CAST((SELECT count(DISTINCT order_id) FROM b) AS DOUBLE) AS support
FROM s WHERE len(product_ids) >= 3 GROUP BY product_ids HAVING count(*) >= 5
