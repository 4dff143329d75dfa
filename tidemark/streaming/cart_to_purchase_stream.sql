-- Each cart add matched to the same user's earliest purchase of the product within one hour.
WITH e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
        FROM web_events) WHERE rn = 1),
ev AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM e),
c AS (SELECT event_id, user_id, product_id, event_ts FROM ev
      WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT event_id, user_id, product_id, event_ts FROM ev WHERE event_type = 'purchase'),
m AS (SELECT c.event_id AS cart_event_id, p.event_id AS purchase_event_id, c.user_id, c.product_id,
             CAST(floor((epoch_us(p.event_ts) - epoch_us(c.event_ts)) / 1000000) AS BIGINT) AS seconds_to_buy,
             row_number() OVER (PARTITION BY c.event_id ORDER BY p.event_ts, p.event_id) AS rn
      FROM c JOIN p ON p.user_id = c.user_id AND p.product_id = c.product_id
                   AND p.event_ts >= c.event_ts AND p.event_ts <= c.event_ts + INTERVAL 1 HOUR)
SELECT cart_event_id, purchase_event_id, user_id, product_id, seconds_to_buy FROM m WHERE rn = 1
