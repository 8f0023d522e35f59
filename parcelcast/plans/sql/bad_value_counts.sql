-- Rows failing each readability or domain check.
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
, checks AS (
  SELECT
    count(*) AS total,
    count(*) FILTER (WHERE event_time IS NULL) AS time_null,
    count(*) FILTER (WHERE event_time IS NOT NULL AND event_ts IS NULL) AS time_unreadable,
    count(*) FILTER (WHERE customer_zip IS NULL) AS zip_null,
    count(*) FILTER (WHERE customer_zip IS NOT NULL AND distance_proxy IS NULL) AS zip_unreadable,
    count(*) FILTER (WHERE weight_kg IS NULL OR isnan(weight_kg)) AS weight_missing,
    count(*) FILTER (WHERE weight_kg IS NOT NULL AND NOT isnan(weight_kg) AND NOT (weight_kg >= 0.5 AND weight_kg <= 10)) AS weight_out_of_range,
    count(*) FILTER (WHERE warehouse IS NOT NULL AND warehouse NOT IN ('NEW_YORK', 'LOS_ANGELES', 'SAN_JOSE', 'DALLAS', 'MIAMI')) AS warehouse_off_list,
    count(*) FILTER (WHERE carrier IS NOT NULL AND carrier NOT IN ('UPS', 'FEDEX', 'USPS', 'DHL')) AS carrier_off_list
  FROM timed
)
SELECT "check", n, CASE WHEN total > 0 THEN n / CAST(total AS DOUBLE) END AS share
FROM checks UNPIVOT (n FOR "check" IN (time_null, time_unreadable, zip_null, zip_unreadable, weight_missing,
                                        weight_out_of_range, warehouse_off_list, carrier_off_list))
