-- Latest version per shopper, e-mail trimmed and lower-cased.
SELECT shopper_id, lower(trim(email)) AS email, display_name, market_id, segment, signup_ts, updated_ts
FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_ts DESC) AS rn FROM shoppers)
WHERE rn = 1
