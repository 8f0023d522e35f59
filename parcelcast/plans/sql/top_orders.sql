-- The 20 orders with the most distinct events.
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, order_id) AS INTEGER) AS rank, order_id, n_events
FROM (SELECT order_id, count(DISTINCT event_id) AS n_events FROM shipment_events
      WHERE order_id IS NOT NULL GROUP BY order_id)
ORDER BY n_events DESC, order_id LIMIT 20
