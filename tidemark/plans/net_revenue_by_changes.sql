WITH sold AS (
  SELECT DISTINCT o.market_id, o.order_ts, o.order_id, l.*,
    lower(trim(o.status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS order_status
  FROM order_lines l JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = l.order_id
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL
), priced AS (
  SELECT market_id, order_ts::DATE AS day, quantity * unit_price * (1 - discount) AS revenue,
    coalesce(order_status = 'cancelled', false) AS is_cancelled,
    coalesce(order_status = 'returned' OR return_flag = 'R', false) AS is_returned
  FROM sold
), days AS (
  SELECT market_id, day, sum(revenue)::DECIMAL(38,4) AS gross,
    coalesce(sum(revenue) FILTER (WHERE is_cancelled), 0)::DECIMAL(38,4) AS cancelled,
    coalesce(sum(revenue) FILTER (WHERE is_returned AND NOT is_cancelled), 0)::DECIMAL(38,4) AS returned
  FROM priced GROUP BY market_id, day
)
SELECT *, (gross - cancelled - returned)::DECIMAL(38,4) AS net FROM days
