-- Staged rows per batch.
SELECT batch_id, count(*) AS rows, count(DISTINCT shipment_id) AS distinct_ids,
       count(*) FILTER (WHERE shipment_id IS NULL) AS null_ids
FROM shipments GROUP BY batch_id
