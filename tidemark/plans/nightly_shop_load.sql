-- Rows read, repeated, rejected and written per table of the nightly load.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
ok AS (SELECT * FROM o WHERE market_id IN (SELECT market_id FROM markets)
       AND lower(trim(status)) IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')),
l AS (SELECT DISTINCT * FROM order_lines),
e AS (SELECT * EXCLUDE (rn), lower(trim(event_type)) AS kind FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn FROM web_events)
      WHERE rn = 1),
c AS (
  SELECT 'markets' AS table_name, (SELECT count(*) FROM markets) AS n_read,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM markets)) AS n_distinct, NULL AS n_written
  UNION ALL SELECT 'products', (SELECT count(*) FROM products),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM products)), NULL
  UNION ALL SELECT 'shoppers', (SELECT count(*) FROM shoppers),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)), NULL
  UNION ALL SELECT 'fx_rates', (SELECT count(*) FROM fx_rates),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM fx_rates)), NULL
  UNION ALL SELECT 'inventory_snapshots', (SELECT count(*) FROM inventory_snapshots),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_snapshots)), NULL
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM o),
         (SELECT count(*) FROM ok)
  UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM l),
         (SELECT count(*) FROM l WHERE order_id IN (SELECT order_id FROM ok) AND quantity > 0
                                       AND unit_price IS NOT NULL)
  UNION ALL SELECT 'web_events', (SELECT count(*) FROM web_events), (SELECT count(*) FROM e),
         (SELECT count(*) FROM e
          WHERE kind IN ('page_view', 'search', 'add_to_cart', 'purchase', 'login', 'error')
            AND CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END
            AND NOT (kind = 'purchase' AND value IS NULL)))
SELECT table_name, n_read, n_read - n_distinct AS n_repeats,
       n_distinct - coalesce(n_written, n_distinct) AS n_rejected, coalesce(n_written, n_distinct) AS n_written
FROM c
