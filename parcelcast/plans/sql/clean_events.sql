-- Processed zone: the six fields and the event id, categories and ZIP filled.
WITH cleaned AS (
  SELECT event_id, order_id,
         coalesce(warehouse, 'UNKNOWN') AS warehouse,
         coalesce(customer_zip, '00000') AS customer_zip,
         weight_kg,
         coalesce(carrier, 'UNKNOWN') AS carrier,
         event_time
  FROM shipment_events
)
SELECT event_id, order_id, warehouse, customer_zip, weight_kg, carrier, event_time FROM cleaned
