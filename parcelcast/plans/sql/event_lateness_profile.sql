-- Landing delay profile per landing date over distinct events.
WITH firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM shipment_events) WHERE rn = 1),
timed_p AS (
  SELECT *,
    regexp_extract(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS tz_text,
    trim(customer_zip, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS zip_text
  FROM firsts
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
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date, count(*) AS n_events,
       count(*) FILTER (WHERE delay > 3600) AS n_late_1h, count(*) FILTER (WHERE delay > 86400) AS n_late_1d,
       count(*) FILTER (WHERE delay < 0) AS n_early, max(delay) AS max_delay_s,
       quantile_cont(delay, 0.5) AS p50_delay_s, quantile_cont(delay, 0.99) AS p99_delay_s
FROM (SELECT landed_at, (epoch_us(landed_at) - epoch_us(event_ts)) / 1e6 AS delay FROM timed WHERE event_ts IS NOT NULL)
GROUP BY 1
