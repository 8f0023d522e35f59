-- Serving feature set of every valid request.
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
)
, valid AS (SELECT *, TRY_CAST(trim(weight_kg, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS w FROM req WHERE CASE
      WHEN warehouse IS NULL OR customer_zip IS NULL OR weight_kg IS NULL OR carrier IS NULL OR event_time IS NULL THEN 'missing_field'
      WHEN NOT regexp_full_match(trim(weight_kg, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           OR NOT coalesce(isfinite(TRY_CAST(trim(weight_kg, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false) THEN 'bad_weight'
      WHEN event_ts IS NULL THEN 'bad_time'
      WHEN NOT regexp_full_match(zip_text, '[+-]?[0-9]+') THEN 'bad_zip'
    END IS NULL)
SELECT request_id, w AS weight_kg,
       CAST(((TRY_CAST(zip_text AS HUGEINT) % 100) + 100) % 100 AS INTEGER) AS distance_proxy,
       CASE WHEN w > 5 THEN 1 ELSE 0 END AS is_heavy,
       CASE WHEN warehouse IN ('NEW_YORK', 'MIAMI') THEN 1 ELSE 0 END AS is_east_coast,
       CASE carrier WHEN 'UPS' THEN 0 WHEN 'FEDEX' THEN 1 WHEN 'DHL' THEN 2 END AS carrier_encoded,
       CASE warehouse WHEN 'NEW_YORK' THEN 0 WHEN 'LOS_ANGELES' THEN 1 WHEN 'MIAMI' THEN 2 WHEN 'SAN_JOSE' THEN 3 END AS warehouse_encoded,
       CASE WHEN length(event_time) > 10 THEN CAST(substr(event_time, 12, 2) AS INTEGER) ELSE 0 END AS event_hour,
       CAST(isodow(CAST(substr(event_time, 1, 10) AS DATE)) - 1 AS INTEGER) AS event_dayofweek,
       CASE WHEN w >= 0 AND w <= 2 THEN 'light' WHEN w > 2 AND w <= 5 THEN 'medium'
            WHEN w > 5 AND w <= 10 THEN 'heavy' END AS weight_bucket
FROM valid
