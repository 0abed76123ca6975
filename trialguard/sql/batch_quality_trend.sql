-- Rejected share per batch with a running share.
WITH shipments_f AS (
  SELECT *, list_filter([CASE WHEN shipment_id IS NULL THEN 1 END, CASE WHEN trial_id IS NULL THEN 2 END, CASE WHEN origin_site IS NULL THEN 3 END, CASE WHEN destination_site IS NULL THEN 4 END, CASE WHEN carrier IS NULL THEN 5 END, CASE WHEN ship_timestamp IS NULL THEN 6 END, CASE WHEN expected_arrival IS NULL THEN 7 END, CASE WHEN actual_arrival IS NULL THEN 8 END, CASE WHEN shipment_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, shipment_id) > 1 THEN 9 END, CASE WHEN coalesce(carrier NOT IN ('Northwind Cold Freight', 'Bluepine Logistics', 'Arcturus Medtrans', 'Halcyon Courier', 'Tundra Express Care', 'Quillon Cryo Services'), false) THEN 10 END, CASE WHEN coalesce(len(list_filter(temperature_log, lambda r: coalesce(isnan(r.temp_c) OR r.temp_c < -50 OR r.temp_c > 50, false))) > 0, false) THEN 11 END, CASE WHEN coalesce(actual_arrival <= ship_timestamp, false) THEN 12 END], lambda x: x IS NOT NULL) AS _fl FROM shipments),
shipments_k AS (
  SELECT batch_id, shipment_id AS _id, list_sort(list_distinct(flatten(list(_fl)))) AS _codes
  FROM shipments_f WHERE shipment_id IS NOT NULL GROUP BY batch_id, shipment_id),
shipments_ann AS (
  SELECT f.* EXCLUDE (_fl),
    CASE WHEN f.shipment_id IS NULL THEN false ELSE len(k._codes) = 0 END AS is_valid,
    CASE WHEN f.shipment_id IS NULL THEN 'shipment_id is null' WHEN len(k._codes) = 0 THEN NULL
         ELSE array_to_string(list_transform(k._codes, lambda c: list_extract(['expect_column_values_to_not_be_null(shipment_id)', 'expect_column_values_to_not_be_null(trial_id)', 'expect_column_values_to_not_be_null(origin_site)', 'expect_column_values_to_not_be_null(destination_site)', 'expect_column_values_to_not_be_null(carrier)', 'expect_column_values_to_not_be_null(ship_timestamp)', 'expect_column_values_to_not_be_null(expected_arrival)', 'expect_column_values_to_not_be_null(actual_arrival)', 'expect_column_values_to_be_unique(shipment_id)', 'expect_column_values_to_be_in_set(carrier)', 'expect_column_values_to_be_in_set(has_implausible_reading)', 'expect_column_pair_values_a_to_be_greater_than_b'], c)), '; ') END AS failure_reason
  FROM shipments_f f LEFT JOIN shipments_k k ON f.batch_id = k.batch_id AND f.shipment_id = k._id),
shipments_pub AS (SELECT * EXCLUDE (is_valid, failure_reason) FROM shipments_ann WHERE is_valid),
dosing_events_f AS (
  SELECT *, list_filter([CASE WHEN event_id IS NULL THEN 1 END, CASE WHEN patient_id IS NULL THEN 2 END, CASE WHEN trial_id IS NULL THEN 3 END, CASE WHEN scheduled_date IS NULL THEN 4 END, CASE WHEN actual_date IS NULL THEN 5 END, CASE WHEN protocol_deviation_flag IS NULL THEN 6 END, CASE WHEN event_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, event_id) > 1 THEN 7 END], lambda x: x IS NOT NULL) AS _fl FROM dosing_events),
dosing_events_k AS (
  SELECT batch_id, event_id AS _id, list_sort(list_distinct(flatten(list(_fl)))) AS _codes
  FROM dosing_events_f WHERE event_id IS NOT NULL GROUP BY batch_id, event_id),
dosing_events_ann AS (
  SELECT f.* EXCLUDE (_fl),
    CASE WHEN f.event_id IS NULL THEN false ELSE len(k._codes) = 0 END AS is_valid,
    CASE WHEN f.event_id IS NULL THEN 'event_id is null' WHEN len(k._codes) = 0 THEN NULL
         ELSE array_to_string(list_transform(k._codes, lambda c: list_extract(['expect_column_values_to_not_be_null(event_id)', 'expect_column_values_to_not_be_null(patient_id)', 'expect_column_values_to_not_be_null(trial_id)', 'expect_column_values_to_not_be_null(scheduled_date)', 'expect_column_values_to_not_be_null(actual_date)', 'expect_column_values_to_not_be_null(protocol_deviation_flag)', 'expect_column_values_to_be_unique(event_id)'], c)), '; ') END AS failure_reason
  FROM dosing_events_f f LEFT JOIN dosing_events_k k ON f.batch_id = k.batch_id AND f.event_id = k._id),
dosing_events_pub AS (SELECT * EXCLUDE (is_valid, failure_reason) FROM dosing_events_ann WHERE is_valid),
sites_f AS (
  SELECT *, list_filter([CASE WHEN site_id IS NULL THEN 1 END, CASE WHEN trial_id IS NULL THEN 2 END, CASE WHEN country IS NULL THEN 3 END, CASE WHEN enrollment_deadline IS NULL THEN 4 END, CASE WHEN enrollment_start_date IS NULL THEN 5 END, CASE WHEN site_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, site_id) > 1 THEN 6 END, CASE WHEN coalesce(enrollment_actual < 0, false) THEN 7 END, CASE WHEN coalesce(enrollment_target < 1, false) THEN 8 END, CASE WHEN coalesce(enrollment_deadline <= enrollment_start_date, false) THEN 9 END], lambda x: x IS NOT NULL) AS _fl FROM sites),
sites_k AS (
  SELECT batch_id, site_id AS _id, list_sort(list_distinct(flatten(list(_fl)))) AS _codes
  FROM sites_f WHERE site_id IS NOT NULL GROUP BY batch_id, site_id),
sites_ann AS (
  SELECT f.* EXCLUDE (_fl),
    CASE WHEN f.site_id IS NULL THEN false ELSE len(k._codes) = 0 END AS is_valid,
    CASE WHEN f.site_id IS NULL THEN 'site_id is null' WHEN len(k._codes) = 0 THEN NULL
         ELSE array_to_string(list_transform(k._codes, lambda c: list_extract(['expect_column_values_to_not_be_null(site_id)', 'expect_column_values_to_not_be_null(trial_id)', 'expect_column_values_to_not_be_null(country)', 'expect_column_values_to_not_be_null(enrollment_deadline)', 'expect_column_values_to_not_be_null(enrollment_start_date)', 'expect_column_values_to_be_unique(site_id)', 'expect_column_values_to_be_between(enrollment_actual)', 'expect_column_values_to_be_between(enrollment_target)', 'expect_column_pair_values_a_to_be_greater_than_b'], c)), '; ') END AS failure_reason
  FROM sites_f f LEFT JOIN sites_k k ON f.batch_id = k.batch_id AND f.site_id = k._id),
sites_pub AS (SELECT * EXCLUDE (is_valid, failure_reason) FROM sites_ann WHERE is_valid),
b AS (
  SELECT 'shipments' AS table_name, batch_id, min(landed_at) AS batch_start, count(*) AS rows, count(*) FILTER (WHERE NOT is_valid) AS invalid_rows FROM shipments_ann GROUP BY batch_id
  UNION ALL SELECT 'sites', batch_id, min(landed_at), count(*), count(*) FILTER (WHERE NOT is_valid) FROM sites_ann GROUP BY batch_id
  UNION ALL SELECT 'dosing_events', batch_id, min(landed_at), count(*), count(*) FILTER (WHERE NOT is_valid) FROM dosing_events_ann GROUP BY batch_id)
SELECT table_name, batch_id, batch_start, rows, invalid_rows, invalid_rows::DOUBLE / rows AS invalid_share,
  (sum(invalid_rows) OVER w)::DOUBLE / (sum(rows) OVER w) AS running_invalid_share
FROM b WINDOW w AS (PARTITION BY table_name ORDER BY batch_start, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
