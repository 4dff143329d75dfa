WITH o AS (
    SELECT DISTINCT order_id, market_id, currency, order_ts FROM shop_orders
), l AS (
    SELECT DISTINCT order_id, line_no, quantity, unit_price, discount FROM order_lines
    WHERE quantity > 0 AND unit_price IS NOT NULL
), r AS (
    SELECT DISTINCT currency, rate_date, eur_per_unit FROM fx_rates
), x AS (
    SELECT o.market_id, o.currency, CAST(o.order_ts AS DATE) AS day,
           sum(l.quantity * l.unit_price * (1 - l.discount)) AS revenue, count(*) AS n
    FROM l JOIN o USING (order_id) GROUP BY 1, 2, 3
), y AS (
    SELECT x.*, (SELECT arg_max(r.eur_per_unit, r.rate_date) FROM r
                 WHERE r.currency = x.currency AND r.rate_date <= x.day) AS rate
    FROM x
)
SELECT market_id, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(round(sum(CAST(revenue AS DECIMAL(25, 4)) * rate), 2) AS DECIMAL(38, 2)) AS revenue_eur,
       CAST(coalesce(sum(n) FILTER (rate IS NULL), 0) AS BIGINT) AS n_unconverted
FROM y GROUP BY 1, 2
