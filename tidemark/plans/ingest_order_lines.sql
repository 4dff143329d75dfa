-- Clean lines: distinct rows minus orphan, non-positive, unpriced or conflicting lines.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT order_id, line_no FROM l GROUP BY 1, 2 HAVING count(*) > 1)
SELECT l.* FROM l
WHERE l.order_id IN (SELECT order_id FROM shop_orders) AND l.quantity > 0 AND l.unit_price IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.order_id = l.order_id AND c.line_no = l.line_no)
