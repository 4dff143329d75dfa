-- Normalised e-mails shared by two or more current shoppers.
WITH cur AS (SELECT shopper_id, lower(trim(email)) AS email FROM (
               SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_ts DESC) AS rn FROM shoppers)
             WHERE rn = 1)
SELECT email, CAST(count(DISTINCT shopper_id) AS BIGINT) AS n_shoppers, list_sort(list(DISTINCT shopper_id)) AS shopper_ids
FROM cur WHERE email IS NOT NULL AND email <> '' GROUP BY 1 HAVING count(DISTINCT shopper_id) >= 2
