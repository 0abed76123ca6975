-- Weekly breaches per temperature profile.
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
cc_usable AS (
  SELECT batch_id, shipment_id, required_temp_range[1] AS lo, required_temp_range[2] AS hi, temperature_log
  FROM shipments_pub
  WHERE temperature_log IS NOT NULL AND required_temp_range[1] IS NOT NULL AND required_temp_range[2] IS NOT NULL),
cc_raw AS (SELECT batch_id, shipment_id, lo, hi, unnest(temperature_log) AS r, generate_subscripts(temperature_log, 1) AS pos FROM cc_usable),
cc_kept AS (
  SELECT batch_id, shipment_id, pos, r.timestamp AS ts,
         (NOT isnan(r.temp_c)) AND (r.temp_c < lo OR r.temp_c > hi) AS out_,
         CASE WHEN isnan(r.temp_c) THEN 0.0 WHEN r.temp_c < lo THEN lo - r.temp_c WHEN r.temp_c > hi THEN r.temp_c - hi ELSE 0.0 END AS exc
  FROM cc_raw WHERE r IS NOT NULL AND r.timestamp IS NOT NULL AND r.temp_c IS NOT NULL),
cc_seq AS (SELECT *, row_number() OVER (PARTITION BY batch_id, shipment_id ORDER BY ts, pos) AS seq FROM cc_kept),
cc_isl AS (SELECT *, seq - row_number() OVER (PARTITION BY batch_id, shipment_id ORDER BY ts, pos) AS grp FROM cc_seq WHERE out_),
cc_runs AS (
  SELECT batch_id, shipment_id, grp, min(seq) AS first_seq, min(ts) AS run_start, max(ts) AS run_end, max(exc) AS peak,
         (epoch_us(max(ts)) - epoch_us(min(ts)))::DOUBLE / 1000000.0::DOUBLE / 60.0::DOUBLE AS dur
  FROM cc_isl GROUP BY batch_id, shipment_id, grp),
cc_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, shipment_id ORDER BY dur DESC, first_seq) AS rk
                 FROM cc_runs WHERE dur > 0) WHERE rk = 1),
gold_cc AS (
  SELECT p.* EXCLUDE (temperature_log),
    u.shipment_id IS NOT NULL AS _usable, coalesce(b.dur, 0.0) AS _dur, coalesce(b.peak, 0.0) AS _peak,
    CASE WHEN u.shipment_id IS NULL THEN NULL ELSE coalesce(b.dur, 0.0) >= 30 END AS is_breach,
    CASE WHEN u.shipment_id IS NULL THEN NULL ELSE printf('%.1f', coalesce(b.dur, 0.0))::DOUBLE END AS breach_duration_minutes,
    CASE WHEN u.shipment_id IS NULL THEN NULL WHEN coalesce(b.dur, 0.0) >= 30 THEN printf('%.2f', b.peak)::DOUBLE ELSE 0.0 END AS max_excursion_c,
    CASE WHEN u.shipment_id IS NULL THEN NULL WHEN coalesce(b.dur, 0.0) < 30 THEN 'none'
         WHEN b.dur >= 60 OR b.peak >= 5 THEN 'critical' WHEN b.dur >= 45 OR b.peak >= 3 THEN 'high' ELSE 'medium' END AS severity,
    CASE WHEN coalesce(b.dur, 0.0) >= 30 THEN b.run_start END AS breach_start,
    CASE WHEN coalesce(b.dur, 0.0) >= 30 THEN b.run_end END AS breach_end
  FROM shipments_pub p
  LEFT JOIN cc_usable u ON p.batch_id = u.batch_id AND p.shipment_id = u.shipment_id
  LEFT JOIN cc_best b ON p.batch_id = b.batch_id AND p.shipment_id = b.shipment_id),
w AS (SELECT date_trunc('week', ship_timestamp::DATE)::DATE AS week_start, CASE WHEN len(required_temp_range) = 2 AND required_temp_range[1] IS NOT NULL AND required_temp_range[2] IS NOT NULL THEN printf('%.1f..%.1f', required_temp_range[1], required_temp_range[2]) END AS profile,
  count(*) AS shipments, count(*) FILTER (WHERE coalesce(is_breach, false)) AS breaches, count(*) FILTER (WHERE severity = 'critical') AS critical
  FROM gold_cc GROUP BY 1, 2)
SELECT week_start, profile, shipments, breaches, critical,
  sum(breaches) OVER (PARTITION BY profile ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_breaches FROM w
