WITH ranked AS (
    SELECT event_id, device_id, lower(trim(event_type, E' \t\n\r\f\x0b')) AS event_type, event_ts, page_url,
           row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts) AS rn
    FROM web_events
), e AS (
    SELECT * FROM ranked WHERE rn = 1
), s AS (
    SELECT event_id, device_id, event_ts,
           nfc_normalize(lower(trim(url_decode(replace(regexp_extract(page_url, '[?&]q=([^&#]*)', 1), '+', ' '))))) AS term
    FROM e WHERE event_type = 'search'
), owned AS (
    SELECT e.event_id, e.event_type, arg_max(s.event_id, (s.event_ts, s.event_id)) AS search_id
    FROM e JOIN s ON s.device_id = e.device_id AND s.event_ts < e.event_ts
        AND s.event_ts >= e.event_ts - INTERVAL 30 MINUTE
    WHERE e.event_type IS DISTINCT FROM 'search' GROUP BY 1, 2
), led AS (
    SELECT search_id, bool_or(event_type = 'page_view') AS viewed,
           bool_or(event_type = 'add_to_cart') AS carted, bool_or(event_type = 'purchase') AS bought
    FROM owned GROUP BY 1
)
SELECT term, count(*) AS n_searches, count(*) FILTER (viewed) AS n_viewed,
       count(*) FILTER (carted) AS n_carted, count(*) FILTER (bought) AS n_bought
FROM s LEFT JOIN led ON led.search_id = s.event_id
WHERE term <> '' GROUP BY 1
