-- Monthly balance of shoppers per segment, from every shopper's segment at each turn of a month.
WITH v AS (SELECT DISTINCT shopper_id, updated_ts AT TIME ZONE 'UTC' AS ts, coalesce(segment, 'unknown') AS segment
           FROM shoppers),
m AS (SELECT unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)), INTERVAL 1 MONTH)) AS s
      FROM v),
a AS (SELECT m.s, v.shopper_id, arg_max(v.segment, v.ts) FILTER (v.ts < m.s) AS old,
             arg_max(v.segment, v.ts) AS new
      FROM m JOIN v ON v.ts < m.s + INTERVAL 1 MONTH GROUP BY 1, 2),
x AS (SELECT s, new AS segment, old IS NOT DISTINCT FROM new AS stayed, old IS NULL AS is_new, true AS at_end FROM a
      UNION ALL SELECT s, old, false, false, false FROM a WHERE old <> new)
SELECT CAST(s AS DATE) AS month, segment,
       count(*) FILTER (stayed OR NOT at_end) AS opening, count(*) FILTER (is_new) AS joined,
       count(*) FILTER (at_end AND NOT stayed AND NOT is_new) AS moved_in,
       count(*) FILTER (NOT at_end) AS moved_out, count(*) FILTER (at_end) AS closing
FROM x GROUP BY 1, 2
