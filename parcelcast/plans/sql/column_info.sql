-- Position, name, type and present values of each analytics column.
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
, counts AS (
SELECT count(event_id) AS c0,
       count(order_id) AS c1,
       count(warehouse) AS c2,
       count(customer_zip) AS c3,
       count(*) FILTER (WHERE weight_kg IS NOT NULL AND NOT isnan(weight_kg)) AS c4,
       count(carrier) AS c5,
       count(event_time) AS c6,
       count(event_ts) AS c7,
       count(event_date) AS c8,
       count(event_hour) AS c9,
       count(event_dayofweek) AS c10,
       count(weight_bucket) AS c11,
       count(distance_proxy) AS c12,
       count(is_heavy) AS c13,
       count(is_east_coast) AS c14,
       count(*) AS c15,
       count(*) AS c16
FROM features)
SELECT CAST(m.position AS INTEGER) AS position, m.name, m.type, u.n_present
FROM (VALUES (1, 'event_id', 'bigint'), (2, 'order_id', 'string'), (3, 'warehouse', 'string'), (4, 'customer_zip', 'string'), (5, 'weight_kg', 'double'), (6, 'carrier', 'string'), (7, 'event_time', 'string'), (8, 'event_ts', 'timestamp'), (9, 'event_date', 'date'), (10, 'event_hour', 'int'), (11, 'event_dayofweek', 'int'), (12, 'weight_bucket', 'string'), (13, 'distance_proxy', 'int'), (14, 'is_heavy', 'boolean'), (15, 'is_east_coast', 'boolean'), (16, 'carrier_encoded', 'int'), (17, 'warehouse_encoded', 'int')) m(position, name, type)
JOIN (SELECT 1 AS position, c0 AS n_present FROM counts UNION ALL SELECT 2 AS position, c1 AS n_present FROM counts UNION ALL SELECT 3 AS position, c2 AS n_present FROM counts UNION ALL SELECT 4 AS position, c3 AS n_present FROM counts UNION ALL SELECT 5 AS position, c4 AS n_present FROM counts UNION ALL SELECT 6 AS position, c5 AS n_present FROM counts UNION ALL SELECT 7 AS position, c6 AS n_present FROM counts UNION ALL SELECT 8 AS position, c7 AS n_present FROM counts UNION ALL SELECT 9 AS position, c8 AS n_present FROM counts UNION ALL SELECT 10 AS position, c9 AS n_present FROM counts UNION ALL SELECT 11 AS position, c10 AS n_present FROM counts UNION ALL SELECT 12 AS position, c11 AS n_present FROM counts UNION ALL SELECT 13 AS position, c12 AS n_present FROM counts UNION ALL SELECT 14 AS position, c13 AS n_present FROM counts UNION ALL SELECT 15 AS position, c14 AS n_present FROM counts UNION ALL SELECT 16 AS position, c15 AS n_present FROM counts UNION ALL SELECT 17 AS position, c16 AS n_present FROM counts) u ON u.position = m.position
