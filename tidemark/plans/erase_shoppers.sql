-- Rows removed or altered per table when erasing shoppers whose current e-mail ends in '.invalid'.
WITH cur AS (SELECT shopper_id, lower(trim(email)) AS email FROM (
               SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_ts DESC) AS rn FROM shoppers)
             WHERE rn = 1),
ids AS (SELECT shopper_id FROM cur WHERE email LIKE '%.invalid')
SELECT 'shoppers' AS table_name, CAST(count(*) AS BIGINT) AS n_rows_changed FROM shoppers WHERE shopper_id IN (SELECT shopper_id FROM ids)
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders WHERE shopper_id IN (SELECT shopper_id FROM ids)
UNION ALL SELECT 'web_events', count(*) FROM web_events WHERE user_id IN (SELECT shopper_id FROM ids)
