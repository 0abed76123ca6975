-- Landing lateness per table and batch.
WITH l AS (
  SELECT 'shipments' AS table_name, batch_id, (epoch_us(landed_at) - epoch_us(actual_arrival))::DOUBLE / 1000000.0::DOUBLE / 3600.0::DOUBLE AS h FROM shipments
  UNION ALL SELECT 'dosing_events', batch_id, (epoch_us(landed_at) - epoch_us(actual_date::TIMESTAMP))::DOUBLE / 1000000.0::DOUBLE / 3600.0::DOUBLE FROM dosing_events)
SELECT table_name, batch_id, count(*) AS rows, count(h) AS timed_rows, count(*) FILTER (WHERE h > 168) AS late_rows,
  max(h) AS max_lateness_hours, count(*) FILTER (WHERE h < 0) AS early_rows FROM l GROUP BY table_name, batch_id
