-- Per-order rows, events, warehouses, weight and time span.
WITH timed_p AS (
  SELECT *,
    regexp_extract(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS tz_text,
    trim(customer_zip, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS zip_text
  FROM shipment_events
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
              AND (length(event_time) = 10 OR substr(event_time, 12, 2) <= '23')
         THEN TRY_CAST(
                substr(event_time, 1, 10) || 'T'
                || CASE WHEN length(event_time) = 10 THEN '00:00:00'
                        WHEN length(event_time) - length(tz_text) = 16 THEN substr(event_time, 12, 5) || ':00'
                        ELSE substr(event_time, 12, length(event_time) - length(tz_text) - 11) END
                || CASE WHEN tz_text IN ('', 'Z') THEN '+00:00' ELSE tz_text END
              AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS event_ts,
    CASE WHEN regexp_full_match(zip_text, '[+-]?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(abs(TRY_CAST(regexp_extract(zip_text, '^([+-]?[0-9]+)', 1) AS BIGINT) - 95000) AS INTEGER)
    END AS distance_proxy
  FROM timed_p
)
, per_event AS (
  SELECT DISTINCT order_id, event_id, CASE WHEN NOT isnan(weight_kg) THEN weight_kg END AS w
  FROM timed WHERE order_id IS NOT NULL
),
weights AS (SELECT order_id, sum(w) AS total_weight_kg FROM per_event GROUP BY order_id)
SELECT t.order_id, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(DISTINCT warehouse) AS n_warehouses, any_value(wt.total_weight_kg) AS total_weight_kg,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM timed t JOIN weights wt ON t.order_id = wt.order_id
WHERE t.order_id IS NOT NULL GROUP BY t.order_id
