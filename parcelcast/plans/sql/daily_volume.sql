-- Events, weight and heavy parcels per event date and warehouse.
WITH cleaned AS (
  SELECT event_id, order_id,
         coalesce(warehouse, 'UNKNOWN') AS warehouse,
         coalesce(customer_zip, '00000') AS customer_zip,
         weight_kg,
         coalesce(carrier, 'UNKNOWN') AS carrier,
         event_time
  FROM shipment_events
),
timed_p AS (
  SELECT *,
    regexp_extract(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS tz_text,
    trim(customer_zip, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS zip_text
  FROM cleaned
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
),
features AS (
  SELECT event_id, order_id, warehouse, customer_zip, weight_kg, carrier, event_time,
    event_ts,
    CAST(event_ts AS DATE) AS event_date,
    CAST(hour(event_ts) AS INTEGER) AS event_hour,
    CAST(dayofweek(event_ts) + 1 AS INTEGER) AS event_dayofweek,
    CASE WHEN weight_kg < 1 THEN 'very_light' WHEN weight_kg < 5 THEN 'light'
         WHEN weight_kg < 10 THEN 'medium' ELSE 'heavy' END AS weight_bucket,
    distance_proxy,
    weight_kg > 7 AS is_heavy,
    warehouse IN ('NEW_YORK', 'MIAMI') AS is_east_coast
  FROM timed
)
SELECT event_date, warehouse, count(*) AS n_events,
       sum(CASE WHEN NOT isnan(weight_kg) THEN weight_kg END) AS total_weight_kg,
       count(*) FILTER (WHERE is_heavy) AS n_heavy
FROM features GROUP BY event_date, warehouse
