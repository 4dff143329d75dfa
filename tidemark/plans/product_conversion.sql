-- Views, cart adds, purchases and conversion per product.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
e2 AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS pj FROM e),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type),
              CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              coalesce(json_type(pj) = 'OBJECT', false) AS props_ok
       FROM e2),
a AS (SELECT product_id,
             count(*) FILTER (WHERE event_type = 'page_view') AS v,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS c,
             count(*) FILTER (WHERE event_type = 'purchase') AS p,
             sum(value) FILTER (WHERE event_type = 'purchase') AS revenue
      FROM ev WHERE product_id IS NOT NULL GROUP BY 1)
SELECT a.product_id, pr.brand, CAST(v AS BIGINT) AS n_views, CAST(c AS BIGINT) AS n_carts,
       CAST(p AS BIGINT) AS n_purchases, revenue,
       CASE WHEN v > 0 THEN CAST(p AS DOUBLE) / v END AS view_to_purchase
FROM a LEFT JOIN products pr USING (product_id)
