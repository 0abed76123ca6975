-- Shipment ids landed more than once.
SELECT shipment_id, count(*) AS rows,
  count(DISTINCT (trial_id, origin_site, destination_site, carrier, ship_timestamp, expected_arrival, actual_arrival, temperature_log, required_temp_range)) AS versions,
  count(DISTINCT batch_id) AS batches, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM shipments WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1
