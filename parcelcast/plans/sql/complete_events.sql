-- Raw rows whose six fields are present and readable.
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
SELECT event_id, order_id, warehouse, customer_zip, weight_kg, carrier, event_time, landed_at AT TIME ZONE 'UTC' AS landed_at
FROM timed
WHERE order_id IS NOT NULL AND warehouse IS NOT NULL AND customer_zip IS NOT NULL
  AND weight_kg IS NOT NULL AND NOT isnan(weight_kg) AND carrier IS NOT NULL
  AND distance_proxy IS NOT NULL AND event_ts IS NOT NULL
