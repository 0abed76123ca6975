-- Newest published row per shipment id.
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
shipments_pub AS (SELECT * EXCLUDE (is_valid, failure_reason) FROM shipments_ann WHERE is_valid)
SELECT * FROM shipments_pub
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, batch_id DESC) = 1
