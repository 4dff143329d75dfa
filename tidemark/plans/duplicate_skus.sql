-- Shop codes held by more than one product.
SELECT upper(trim(sku)) AS sku, CAST(count(DISTINCT product_id) AS BIGINT) AS n_products,
       list_sort(list(DISTINCT product_id)) AS product_ids,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS n_active
FROM products GROUP BY 1 HAVING count(DISTINCT product_id) >= 2
