-- Model zone: analytics rows plus the synthetic label.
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
hash_values AS (
  SELECT v, hex(encode(v)) AS hx, octet_length(encode(v)) AS n FROM (SELECT carrier AS v FROM cleaned UNION SELECT warehouse FROM cleaned)
),
hash_blocks AS (
  SELECT v, n,
    list_transform(range(n // 4), lambda j:
        CAST(('0x' || substr(hx, 8 * j + 1, 2))::BIGINT
           + ('0x' || substr(hx, 8 * j + 3, 2))::BIGINT * 256
           + ('0x' || substr(hx, 8 * j + 5, 2))::BIGINT * 65536
           + ('0x' || substr(hx, 8 * j + 7, 2))::BIGINT * 16777216 AS BIGINT))
    || list_transform(range(n - n % 4, n), lambda i:
        CAST(('0x' || substr(hx, 2 * i + 1, 2))::BIGINT
             + CASE WHEN ('0x' || substr(hx, 2 * i + 1, 2))::BIGINT >= 128 THEN 4294967040 ELSE 0 END AS BIGINT)) AS ks
  FROM hash_values
),
hash_mixed AS (
  SELECT v, n, list_transform(ks, lambda k: (
      (((((CAST(k AS HUGEINT) * 3432918353) % 4294967296) << 15)
        | (((CAST(k AS HUGEINT) * 3432918353) % 4294967296) >> 17)) % 4294967296)
      * 461845907) % 4294967296) AS k1s
  FROM hash_blocks
),
hash_reduced AS (
  SELECT v, n, list_reduce([CAST(42 AS HUGEINT)] || k1s, lambda h, k:
      ((((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296) AS h
  FROM hash_mixed
),
hash_f1 AS (SELECT v, xor(xor(h, n), xor(h, n) >> 16) AS h FROM hash_reduced),
hash_f2 AS (SELECT v, (h * 2246822507) % 4294967296 AS h FROM hash_f1),
hash_f3 AS (SELECT v, xor(h, h >> 13) AS h FROM hash_f2),
hash_f4 AS (SELECT v, (h * 3266489909) % 4294967296 AS h FROM hash_f3),
codes AS (
  SELECT v, CAST(CASE WHEN xor(h, h >> 16) >= 2147483648 THEN xor(h, h >> 16) - 4294967296
                      ELSE xor(h, h >> 16) END AS INTEGER) AS code
  FROM hash_f4
),
analytics AS (
  SELECT f.event_id, f.order_id, f.warehouse, f.customer_zip, f.weight_kg, f.carrier, f.event_time,
         f.event_ts, f.event_date, f.event_hour, f.event_dayofweek, f.weight_bucket, f.distance_proxy,
         f.is_heavy, f.is_east_coast, cc.code AS carrier_encoded, wc.code AS warehouse_encoded
  FROM features f JOIN codes cc ON cc.v = f.carrier JOIN codes wc ON wc.v = f.warehouse
),
terms AS (
  SELECT *,
    CAST(CASE WHEN weight_kg < 2 THEN 0.5 WHEN weight_kg < 5 THEN 1.0 WHEN weight_kg < 8 THEN 1.5 ELSE 2.0 END AS DOUBLE) AS w_effect,
    CAST(CASE WHEN carrier = 'FEDEX' THEN 1.0 WHEN carrier = 'UPS' THEN 1.2 WHEN carrier = 'DHL' THEN 1.4 ELSE 1.3 END AS DOUBLE) AS c_effect,
    distance_proxy * CAST(1.3 AS DOUBLE) AS d_effect,
    CAST(CASE WHEN event_dayofweek IN (5, 6) THEN 0.8 ELSE 0.4 END AS DOUBLE) AS dow_effect,
    CAST(CAST('0x' || substr(md5('noise:42:' || CAST(event_id AS VARCHAR)), 1, 8) AS BIGINT) AS DOUBLE)
      / 4294967296 * CAST(0.7 AS DOUBLE) AS noise_term
  FROM analytics
),
labeled AS (
  SELECT *,
    CAST(1.5 AS DOUBLE) + w_effect + c_effect + d_effect + dow_effect + noise_term AS delivery_days
  FROM terms
)
SELECT event_id, order_id, warehouse, customer_zip, weight_kg, carrier, event_time, event_ts, event_date, event_hour, event_dayofweek, weight_bucket, distance_proxy, is_heavy, is_east_coast, carrier_encoded, warehouse_encoded, delivery_days FROM labeled
