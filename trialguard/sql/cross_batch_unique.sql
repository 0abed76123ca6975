-- Rows whose shipment id already arrived in an earlier batch.
WITH b AS (SELECT batch_id, min(landed_at) AS start FROM shipments GROUP BY batch_id),
k AS (SELECT s.batch_id, s.shipment_id, count(*) AS rows_in_batch, any_value(b.start) AS start
      FROM shipments s JOIN b USING (batch_id) WHERE s.shipment_id IS NOT NULL GROUP BY s.batch_id, s.shipment_id),
f AS (SELECT shipment_id, arg_min(batch_id, (start, batch_id)) AS first_batch_id, min((start, batch_id)) AS first_pos
      FROM k GROUP BY shipment_id)
SELECT k.batch_id, k.shipment_id, f.first_batch_id, k.rows_in_batch
FROM k JOIN f USING (shipment_id) WHERE (k.start, k.batch_id) > f.first_pos
