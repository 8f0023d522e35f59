-- Weight statistics per carrier.
WITH cleaned AS (
  SELECT event_id, order_id,
         coalesce(warehouse, 'UNKNOWN') AS warehouse,
         coalesce(customer_zip, '00000') AS customer_zip,
         weight_kg,
         coalesce(carrier, 'UNKNOWN') AS carrier,
         event_time
  FROM shipment_events
)
SELECT carrier, count(w) AS n, count(*) - count(w) AS n_missing, avg(w) AS mean, min(w) AS min,
       quantile_cont(w, 0.25) AS p25, quantile_cont(w, 0.5) AS p50, quantile_cont(w, 0.75) AS p75, max(w) AS max
FROM (SELECT carrier, CASE WHEN NOT isnan(weight_kg) THEN weight_kg END AS w FROM cleaned)
GROUP BY carrier
