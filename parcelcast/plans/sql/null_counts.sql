-- Missing values per column of the model zone.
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
),
terms AS (
  SELECT *,
    CAST(CASE WHEN weight_kg < 2 THEN 0.5 WHEN weight_kg < 5 THEN 1.0 WHEN weight_kg < 8 THEN 1.5 ELSE 2.0 END AS DOUBLE) AS w_effect,
    CAST(CASE WHEN carrier = 'FEDEX' THEN 1.0 WHEN carrier = 'UPS' THEN 1.2 WHEN carrier = 'DHL' THEN 1.4 ELSE 1.3 END AS DOUBLE) AS c_effect,
    distance_proxy * CAST(1.3 AS DOUBLE) AS d_effect,
    CAST(CASE WHEN event_dayofweek IN (5, 6) THEN 0.8 ELSE 0.4 END AS DOUBLE) AS dow_effect,
    CAST(CAST('0x' || substr(md5('noise:42:' || CAST(event_id AS VARCHAR)), 1, 8) AS BIGINT) AS DOUBLE)
      / 4294967296 * CAST(0.7 AS DOUBLE) AS noise_term
  FROM features
),
labeled AS (
  SELECT *,
    CAST(1.5 AS DOUBLE) + w_effect + c_effect + d_effect + dow_effect + noise_term AS delivery_days
  FROM terms
)
, counts AS (
SELECT count(*) - count(event_id) AS c0,
       count(*) - count(order_id) AS c1,
       count(*) - count(warehouse) AS c2,
       count(*) - count(customer_zip) AS c3,
       count(*) FILTER (WHERE weight_kg IS NULL OR isnan(weight_kg)) AS c4,
       count(*) - count(carrier) AS c5,
       count(*) - count(event_time) AS c6,
       count(*) - count(event_ts) AS c7,
       count(*) - count(event_date) AS c8,
       count(*) - count(event_hour) AS c9,
       count(*) - count(event_dayofweek) AS c10,
       count(*) - count(weight_bucket) AS c11,
       count(*) - count(distance_proxy) AS c12,
       count(*) - count(is_heavy) AS c13,
       count(*) - count(is_east_coast) AS c14,
       CAST(0 AS BIGINT) AS c15,
       CAST(0 AS BIGINT) AS c16,
       count(*) FILTER (WHERE delivery_days IS NULL OR isnan(delivery_days)) AS c17
FROM labeled)
SELECT 'event_id' AS "column", c0 AS n_missing FROM counts UNION ALL SELECT 'order_id' AS "column", c1 AS n_missing FROM counts UNION ALL SELECT 'warehouse' AS "column", c2 AS n_missing FROM counts UNION ALL SELECT 'customer_zip' AS "column", c3 AS n_missing FROM counts UNION ALL SELECT 'weight_kg' AS "column", c4 AS n_missing FROM counts UNION ALL SELECT 'carrier' AS "column", c5 AS n_missing FROM counts UNION ALL SELECT 'event_time' AS "column", c6 AS n_missing FROM counts UNION ALL SELECT 'event_ts' AS "column", c7 AS n_missing FROM counts UNION ALL SELECT 'event_date' AS "column", c8 AS n_missing FROM counts UNION ALL SELECT 'event_hour' AS "column", c9 AS n_missing FROM counts UNION ALL SELECT 'event_dayofweek' AS "column", c10 AS n_missing FROM counts UNION ALL SELECT 'weight_bucket' AS "column", c11 AS n_missing FROM counts UNION ALL SELECT 'distance_proxy' AS "column", c12 AS n_missing FROM counts UNION ALL SELECT 'is_heavy' AS "column", c13 AS n_missing FROM counts UNION ALL SELECT 'is_east_coast' AS "column", c14 AS n_missing FROM counts UNION ALL SELECT 'carrier_encoded' AS "column", c15 AS n_missing FROM counts UNION ALL SELECT 'warehouse_encoded' AS "column", c16 AS n_missing FROM counts UNION ALL SELECT 'delivery_days' AS "column", c17 AS n_missing FROM counts
