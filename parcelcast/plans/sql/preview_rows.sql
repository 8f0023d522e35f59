-- The ten processed rows with the smallest event ids.
WITH cleaned AS (
  SELECT event_id, order_id,
         coalesce(warehouse, 'UNKNOWN') AS warehouse,
         coalesce(customer_zip, '00000') AS customer_zip,
         weight_kg,
         coalesce(carrier, 'UNKNOWN') AS carrier,
         event_time
  FROM shipment_events
)
SELECT CAST(row_number() OVER (ORDER BY event_id) AS INTEGER) AS rank, event_id, order_id, warehouse,
       customer_zip, weight_kg, carrier, event_time
FROM cleaned ORDER BY event_id LIMIT 10
