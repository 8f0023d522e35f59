-- How often the training and serving feature sets disagree, per model input.
WITH req_p AS (
  SELECT *,
    regexp_extract(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS tz_text,
    trim(customer_zip, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS zip_text
  FROM score_requests
),
req AS (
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
  FROM req_p
),
hash_values AS (
  SELECT v, hex(encode(v)) AS hx, octet_length(encode(v)) AS n FROM (SELECT carrier AS v FROM score_requests WHERE carrier IS NOT NULL UNION SELECT warehouse FROM score_requests WHERE warehouse IS NOT NULL)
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
valid AS (
  SELECT *, TRY_CAST(trim(weight_kg, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS w FROM req WHERE CASE
      WHEN warehouse IS NULL OR customer_zip IS NULL OR weight_kg IS NULL OR carrier IS NULL OR event_time IS NULL THEN 'missing_field'
      WHEN NOT regexp_full_match(trim(weight_kg, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           OR NOT coalesce(isfinite(TRY_CAST(trim(weight_kg, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false) THEN 'bad_weight'
      WHEN event_ts IS NULL THEN 'bad_time'
      WHEN NOT regexp_full_match(zip_text, '[+-]?[0-9]+') THEN 'bad_zip'
    END IS NULL
),
pairs AS (
  SELECT
    w AS t_weight_kg, w AS s_weight_kg,
    CAST(distance_proxy AS DOUBLE) AS t_distance_proxy,
    CAST(((TRY_CAST(zip_text AS HUGEINT) % 100) + 100) % 100 AS DOUBLE) AS s_distance_proxy,
    CAST(CAST(w > 7 AS INTEGER) AS DOUBLE) AS t_is_heavy, CAST(CASE WHEN w > 5 THEN 1 ELSE 0 END AS DOUBLE) AS s_is_heavy,
    CAST(CAST(warehouse IN ('NEW_YORK', 'MIAMI') AS INTEGER) AS DOUBLE) AS t_is_east_coast,
    CAST(CASE WHEN warehouse IN ('NEW_YORK', 'MIAMI') THEN 1 ELSE 0 END AS DOUBLE) AS s_is_east_coast,
    CAST(cc.code AS DOUBLE) AS t_carrier_encoded,
    CAST(CASE carrier WHEN 'UPS' THEN 0 WHEN 'FEDEX' THEN 1 WHEN 'DHL' THEN 2 END AS DOUBLE) AS s_carrier_encoded,
    CAST(wc.code AS DOUBLE) AS t_warehouse_encoded,
    CAST(CASE warehouse WHEN 'NEW_YORK' THEN 0 WHEN 'LOS_ANGELES' THEN 1 WHEN 'MIAMI' THEN 2 WHEN 'SAN_JOSE' THEN 3 END AS DOUBLE) AS s_warehouse_encoded,
    CAST(hour(event_ts) AS DOUBLE) AS t_event_hour,
    CAST(CASE WHEN length(event_time) > 10 THEN CAST(substr(event_time, 12, 2) AS INTEGER) ELSE 0 END AS DOUBLE) AS s_event_hour,
    CAST(dayofweek(event_ts) + 1 AS DOUBLE) AS t_event_dayofweek,
    CAST(isodow(CAST(substr(event_time, 1, 10) AS DATE)) - 1 AS DOUBLE) AS s_event_dayofweek
  FROM valid v JOIN codes cc ON cc.v = v.carrier JOIN codes wc ON wc.v = v.warehouse
)
SELECT 'weight_kg' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE t_weight_kg IS DISTINCT FROM s_weight_kg) AS n_differ,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE t_weight_kg IS DISTINCT FROM s_weight_kg) / CAST(count(*) AS DOUBLE) END AS share_differ
FROM pairs
UNION ALL
SELECT 'distance_proxy' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE t_distance_proxy IS DISTINCT FROM s_distance_proxy) AS n_differ,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE t_distance_proxy IS DISTINCT FROM s_distance_proxy) / CAST(count(*) AS DOUBLE) END AS share_differ
FROM pairs
UNION ALL
SELECT 'is_heavy' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE t_is_heavy IS DISTINCT FROM s_is_heavy) AS n_differ,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE t_is_heavy IS DISTINCT FROM s_is_heavy) / CAST(count(*) AS DOUBLE) END AS share_differ
FROM pairs
UNION ALL
SELECT 'is_east_coast' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE t_is_east_coast IS DISTINCT FROM s_is_east_coast) AS n_differ,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE t_is_east_coast IS DISTINCT FROM s_is_east_coast) / CAST(count(*) AS DOUBLE) END AS share_differ
FROM pairs
UNION ALL
SELECT 'carrier_encoded' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE t_carrier_encoded IS DISTINCT FROM s_carrier_encoded) AS n_differ,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE t_carrier_encoded IS DISTINCT FROM s_carrier_encoded) / CAST(count(*) AS DOUBLE) END AS share_differ
FROM pairs
UNION ALL
SELECT 'warehouse_encoded' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE t_warehouse_encoded IS DISTINCT FROM s_warehouse_encoded) AS n_differ,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE t_warehouse_encoded IS DISTINCT FROM s_warehouse_encoded) / CAST(count(*) AS DOUBLE) END AS share_differ
FROM pairs
UNION ALL
SELECT 'event_hour' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE t_event_hour IS DISTINCT FROM s_event_hour) AS n_differ,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE t_event_hour IS DISTINCT FROM s_event_hour) / CAST(count(*) AS DOUBLE) END AS share_differ
FROM pairs
UNION ALL
SELECT 'event_dayofweek' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE t_event_dayofweek IS DISTINCT FROM s_event_dayofweek) AS n_differ,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE t_event_dayofweek IS DISTINCT FROM s_event_dayofweek) / CAST(count(*) AS DOUBLE) END AS share_differ
FROM pairs
