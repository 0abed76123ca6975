-- Audit summary of every landed batch of the three tables; each batch judged alone.
WITH sh AS (
  SELECT batch_id, shipment_id AS id,
    list_filter([CASE WHEN shipment_id IS NULL THEN 1 END, CASE WHEN trial_id IS NULL THEN 2 END,
     CASE WHEN origin_site IS NULL THEN 3 END, CASE WHEN destination_site IS NULL THEN 4 END,
     CASE WHEN carrier IS NULL THEN 5 END, CASE WHEN ship_timestamp IS NULL THEN 6 END,
     CASE WHEN expected_arrival IS NULL THEN 7 END, CASE WHEN actual_arrival IS NULL THEN 8 END,
     CASE WHEN shipment_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, shipment_id) > 1 THEN 9 END,
     CASE WHEN coalesce(carrier NOT IN ('Northwind Cold Freight', 'Bluepine Logistics', 'Arcturus Medtrans',
        'Halcyon Courier', 'Tundra Express Care', 'Quillon Cryo Services'), false) THEN 10 END,
     CASE WHEN coalesce(len(list_filter(temperature_log,
        lambda r: coalesce(isnan(r.temp_c) OR r.temp_c < -50 OR r.temp_c > 50, false))) > 0, false) THEN 11 END,
     CASE WHEN coalesce(actual_arrival <= ship_timestamp, false) THEN 12 END], lambda x: x IS NOT NULL) AS fl
  FROM shipments),
si AS (
  SELECT batch_id, site_id AS id,
    list_filter([CASE WHEN site_id IS NULL THEN 1 END, CASE WHEN trial_id IS NULL THEN 2 END,
     CASE WHEN country IS NULL THEN 3 END, CASE WHEN enrollment_deadline IS NULL THEN 4 END,
     CASE WHEN enrollment_start_date IS NULL THEN 5 END,
     CASE WHEN site_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, site_id) > 1 THEN 6 END,
     CASE WHEN coalesce(enrollment_actual < 0, false) THEN 7 END,
     CASE WHEN coalesce(enrollment_target < 1, false) THEN 8 END,
     CASE WHEN coalesce(enrollment_deadline <= enrollment_start_date, false) THEN 9 END], lambda x: x IS NOT NULL) AS fl
  FROM sites),
de AS (
  SELECT batch_id, event_id AS id,
    list_filter([CASE WHEN event_id IS NULL THEN 1 END, CASE WHEN patient_id IS NULL THEN 2 END,
     CASE WHEN trial_id IS NULL THEN 3 END, CASE WHEN scheduled_date IS NULL THEN 4 END,
     CASE WHEN actual_date IS NULL THEN 5 END, CASE WHEN protocol_deviation_flag IS NULL THEN 6 END,
     CASE WHEN event_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, event_id) > 1 THEN 7 END],
     lambda x: x IS NOT NULL) AS fl
  FROM dosing_events),
allrows AS (
  SELECT 'shipments' AS table_name, 12 AS n_checks, * FROM sh
  UNION ALL SELECT 'sites', 9, * FROM si
  UNION ALL SELECT 'dosing_events', 7, * FROM de)
SELECT table_name, batch_id, count(*) AS total_rows,
  (any_value(n_checks) - len(list_distinct(flatten(list(fl)))))::INTEGER AS checks_passed,
  len(list_distinct(flatten(list(fl))))::INTEGER AS checks_failed,
  len(list_distinct(flatten(list(fl)))) = 0 AS success,
  count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND len(fl) > 0) AS failed_ids,
  count(*) FILTER (WHERE id IS NULL) AS null_id_rows
FROM allrows GROUP BY table_name, batch_id
