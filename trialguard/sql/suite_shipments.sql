-- Failing rows per shipment check, the whole table as one batch.
WITH f AS (
  SELECT
    count(*) FILTER (WHERE shipment_id IS NULL) AS c1, count(*) FILTER (WHERE trial_id IS NULL) AS c2,
    count(*) FILTER (WHERE origin_site IS NULL) AS c3, count(*) FILTER (WHERE destination_site IS NULL) AS c4,
    count(*) FILTER (WHERE carrier IS NULL) AS c5, count(*) FILTER (WHERE ship_timestamp IS NULL) AS c6,
    count(*) FILTER (WHERE expected_arrival IS NULL) AS c7, count(*) FILTER (WHERE actual_arrival IS NULL) AS c8,
    count(*) FILTER (WHERE coalesce(carrier NOT IN ('Northwind Cold Freight', 'Bluepine Logistics', 'Arcturus Medtrans',
        'Halcyon Courier', 'Tundra Express Care', 'Quillon Cryo Services'), false)) AS c10,
    count(*) FILTER (WHERE coalesce(len(list_filter(temperature_log,
        lambda r: coalesce(isnan(r.temp_c) OR r.temp_c < -50 OR r.temp_c > 50, false))) > 0, false)) AS c11,
    count(*) FILTER (WHERE coalesce(actual_arrival <= ship_timestamp, false)) AS c12
  FROM shipments),
u AS (SELECT coalesce(sum(n), 0) AS c9 FROM (SELECT count(*) AS n FROM shipments WHERE shipment_id IS NOT NULL
                                              GROUP BY shipment_id HAVING count(*) > 1)),
t AS (
  SELECT 'expect_column_values_to_not_be_null(shipment_id)' AS check_label, c1 AS failing_rows FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(trial_id)', c2 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(origin_site)', c3 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(destination_site)', c4 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(carrier)', c5 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(ship_timestamp)', c6 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(expected_arrival)', c7 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(actual_arrival)', c8 FROM f
  UNION ALL SELECT 'expect_column_values_to_be_unique(shipment_id)', c9 FROM u
  UNION ALL SELECT 'expect_column_values_to_be_in_set(carrier)', c10 FROM f
  UNION ALL SELECT 'expect_column_values_to_be_in_set(has_implausible_reading)', c11 FROM f
  UNION ALL SELECT 'expect_column_pair_values_a_to_be_greater_than_b', c12 FROM f)
SELECT check_label, failing_rows::BIGINT AS failing_rows, failing_rows = 0 AS success FROM t
