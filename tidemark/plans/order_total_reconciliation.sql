-- Orders whose billed total differs from the sum of their counted lines.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
cl AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS revenue
  FROM l JOIN o USING (order_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL),
uo AS (SELECT * REPLACE (lower(trim(status)) AS status) FROM o
       WHERE order_id IN (SELECT order_id FROM o GROUP BY 1 HAVING count(*) = 1)),
s AS (SELECT order_id, sum(revenue) AS total FROM cl GROUP BY 1),
x AS (SELECT uo.order_id, uo.total_amount AS billed,
             CAST(coalesce(round(s.total, 2), 0) AS DECIMAL(38,2)) AS computed, s.total IS NULL AS none
      FROM uo LEFT JOIN s USING (order_id))
SELECT order_id, billed, computed, CAST(billed - computed AS DECIMAL(38,2)) AS diff
FROM x WHERE billed IS NULL OR none OR billed <> computed
