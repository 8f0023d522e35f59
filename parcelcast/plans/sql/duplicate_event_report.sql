-- Events delivered more than once.
SELECT event_id, count(*) AS copies, min(landed_at) AT TIME ZONE 'UTC' AS first_landed,
       max(landed_at) AT TIME ZONE 'UTC' AS last_landed
FROM shipment_events GROUP BY event_id HAVING count(*) > 1
