-- One row per event id.
SELECT event_id, any_value(order_id) AS order_id, any_value(warehouse) AS warehouse,
       any_value(customer_zip) AS customer_zip, any_value(weight_kg) AS weight_kg,
       any_value(carrier) AS carrier, any_value(event_time) AS event_time, any_value(landed_at) AT TIME ZONE 'UTC' AS landed_at
FROM shipment_events GROUP BY event_id
