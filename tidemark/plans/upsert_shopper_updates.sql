-- Final table after applying all versions: the latest version per shopper, unchanged.
SELECT shopper_id, email, display_name, market_id, segment, signup_ts, updated_ts
FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_ts DESC) AS rn FROM shoppers)
WHERE rn = 1
