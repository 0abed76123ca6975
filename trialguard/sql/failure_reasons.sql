-- Each failing shipment id per batch with the labels of the checks it failed, in suite order.
WITH flags AS (
  SELECT batch_id, shipment_id,
    [CASE WHEN trial_id IS NULL THEN 2 END,
     CASE WHEN origin_site IS NULL THEN 3 END, CASE WHEN destination_site IS NULL THEN 4 END,
     CASE WHEN carrier IS NULL THEN 5 END, CASE WHEN ship_timestamp IS NULL THEN 6 END,
     CASE WHEN expected_arrival IS NULL THEN 7 END, CASE WHEN actual_arrival IS NULL THEN 8 END,
     CASE WHEN count(*) OVER (PARTITION BY batch_id, shipment_id) > 1 THEN 9 END,
     CASE WHEN coalesce(carrier NOT IN ('Northwind Cold Freight', 'Bluepine Logistics', 'Arcturus Medtrans',
        'Halcyon Courier', 'Tundra Express Care', 'Quillon Cryo Services'), false) THEN 10 END,
     CASE WHEN coalesce(len(list_filter(temperature_log,
        lambda r: coalesce(isnan(r.temp_c) OR r.temp_c < -50 OR r.temp_c > 50, false))) > 0, false) THEN 11 END,
     CASE WHEN coalesce(actual_arrival <= ship_timestamp, false) THEN 12 END] AS fl
  FROM shipments WHERE shipment_id IS NOT NULL),
per_id AS (
  SELECT batch_id, shipment_id, list_sort(list_distinct(flatten(list(list_filter(fl, lambda x: x IS NOT NULL))))) AS codes
  FROM flags GROUP BY batch_id, shipment_id),
labels AS (
  SELECT * FROM (VALUES
    (2, 'expect_column_values_to_not_be_null(trial_id)'), (3, 'expect_column_values_to_not_be_null(origin_site)'),
    (4, 'expect_column_values_to_not_be_null(destination_site)'), (5, 'expect_column_values_to_not_be_null(carrier)'),
    (6, 'expect_column_values_to_not_be_null(ship_timestamp)'), (7, 'expect_column_values_to_not_be_null(expected_arrival)'),
    (8, 'expect_column_values_to_not_be_null(actual_arrival)'), (9, 'expect_column_values_to_be_unique(shipment_id)'),
    (10, 'expect_column_values_to_be_in_set(carrier)'), (11, 'expect_column_values_to_be_in_set(has_implausible_reading)'),
    (12, 'expect_column_pair_values_a_to_be_greater_than_b')) AS t(code, label))
SELECT p.batch_id, p.shipment_id,
       (SELECT list(l.label ORDER BY l.code) FROM labels l WHERE list_contains(p.codes, l.code)) AS reasons
FROM per_id p WHERE len(p.codes) > 0
