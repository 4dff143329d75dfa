-- Validity intervals of each distinct shopper version.
WITH v AS (SELECT DISTINCT * FROM shoppers)
SELECT shopper_id, email, display_name, market_id, segment, signup_ts, updated_ts AS valid_from,
       lead(updated_ts) OVER (PARTITION BY shopper_id ORDER BY updated_ts) AS valid_to,
       lead(updated_ts) OVER (PARTITION BY shopper_id ORDER BY updated_ts) IS NULL AS is_current
FROM v
