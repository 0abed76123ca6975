-- Shipment ids on two or more rows.
SELECT shipment_id, count(*) AS occurrences FROM shipments
WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1
