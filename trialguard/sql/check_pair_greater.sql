-- Shipments that arrived no later than they were shipped.
SELECT shipment_id, batch_id, ship_timestamp, actual_arrival FROM shipments
WHERE actual_arrival <= ship_timestamp
