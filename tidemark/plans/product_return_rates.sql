-- Return rate per product over distinct lines with positive quantity.
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE quantity > 0),
a AS (SELECT product_id, count(*) AS n_lines, count(*) FILTER (WHERE return_flag = 'R') AS n_returned FROM l GROUP BY 1)
SELECT a.product_id, p.brand, CAST(a.n_lines AS BIGINT) AS n_lines, CAST(a.n_returned AS BIGINT) AS n_returned,
       CAST(a.n_returned AS DOUBLE) / CAST(a.n_lines AS DOUBLE) AS return_rate
FROM a LEFT JOIN products p USING (product_id)
