-- Share of each carrier in every warehouse's events.
WITH cleaned AS (
  SELECT event_id, order_id,
         coalesce(warehouse, 'UNKNOWN') AS warehouse,
         coalesce(customer_zip, '00000') AS customer_zip,
         weight_kg,
         coalesce(carrier, 'UNKNOWN') AS carrier,
         event_time
  FROM shipment_events
)
SELECT warehouse, carrier, count(*) AS n_events,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY warehouse) AS DOUBLE) AS share
FROM cleaned GROUP BY warehouse, carrier
