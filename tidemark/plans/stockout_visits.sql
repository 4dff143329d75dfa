WITH events AS (
  SELECT device_id, product_id, event_ts, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS kind
  FROM web_events WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) = 1
), marked AS (
  SELECT *, CASE WHEN event_ts <= lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) + INTERVAL 30 MINUTE
    THEN 0 ELSE 1 END AS opens FROM events
), visits AS (
  SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY event_ts) AS visit FROM marked
), levels AS (
  SELECT product_id, snapshot_date, max(stock_units) AS units FROM inventory_snapshots
  WHERE stock_units IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT *, sum(CASE WHEN units > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS run FROM levels
), outs AS (
  SELECT product_id, min(snapshot_date) AS out_from, max(snapshot_date) AS out_until
  FROM runs WHERE units <= 0 GROUP BY product_id, run
), met AS (
  SELECT o.*, v.device_id, v.visit, min(v.event_ts) AS met_ts
  FROM outs o JOIN visits v ON v.product_id = o.product_id AND v.kind = 'page_view'
    AND v.event_ts::DATE BETWEEN o.out_from AND o.out_until GROUP BY ALL
), bought AS (
  SELECT m.product_id, m.out_from, m.device_id, m.visit,
    bool_or(v.product_id = m.product_id) AS same, bool_or(v.product_id <> m.product_id) AS other
  FROM met m JOIN visits v ON v.device_id = m.device_id AND v.visit = m.visit AND v.kind = 'purchase'
    AND v.event_ts > m.met_ts GROUP BY ALL
)
SELECT product_id, out_from, out_until, count(*) AS n_sessions,
  count(*) FILTER (WHERE same) AS n_bought_same, count(*) FILTER (WHERE other) AS n_bought_other
FROM met LEFT JOIN bought USING (product_id, out_from, device_id, visit) GROUP BY ALL
