-- Requests per received date and validation outcome.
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
, outcomes AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date,
                      coalesce(CASE
      WHEN warehouse IS NULL OR customer_zip IS NULL OR weight_kg IS NULL OR carrier IS NULL OR event_time IS NULL THEN 'missing_field'
      WHEN NOT regexp_full_match(trim(weight_kg, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           OR NOT coalesce(isfinite(TRY_CAST(trim(weight_kg, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false) THEN 'bad_weight'
      WHEN event_ts IS NULL THEN 'bad_time'
      WHEN NOT regexp_full_match(zip_text, '[+-]?[0-9]+') THEN 'bad_zip'
    END, 'accepted') AS outcome FROM req)
SELECT received_date, outcome, count(*) AS n,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY received_date) AS DOUBLE) AS share
FROM outcomes GROUP BY received_date, outcome
