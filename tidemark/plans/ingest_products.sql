-- Clean catalogue.
SELECT product_id, sku, trim(product_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS product_name, trim(brand, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS brand,
       coalesce(category, 'unknown') AS category, list_price, launched_on, is_active
FROM products
