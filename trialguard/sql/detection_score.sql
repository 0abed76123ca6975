-- Rules scored against injected labels.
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
gd AS (SELECT *, datediff('day', scheduled_date, actual_date)::DOUBLE AS _delta,
             abs(datediff('day', scheduled_date, actual_date)) > 3 AS _sig,
             coalesce(protocol_deviation_flag, false) AS _flag FROM dosing_events_pub),
gold_dose AS (
  SELECT * EXCLUDE (_delta, _sig, _flag),
    CASE WHEN _delta IS NULL THEN NULL ELSE _sig OR protocol_deviation_flag END AS is_deviation,
    _delta AS delta_days,
    CASE WHEN _delta IS NULL THEN NULL WHEN _sig AND abs(_delta) >= 9 THEN 'critical' WHEN _sig AND abs(_delta) >= 6 THEN 'high'
         WHEN _sig THEN 'medium' WHEN _flag THEN 'medium' ELSE 'none' END AS severity,
    CASE WHEN _delta IS NULL THEN NULL WHEN _sig AND _flag THEN 'both' WHEN _sig THEN 'date_window'
         WHEN _flag THEN 'flag' ELSE 'none' END AS source
  FROM gd),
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
gs_p AS (SELECT *, datediff('day', enrollment_start_date, DATE '2026-06-30') AS _elapsed,
             datediff('day', DATE '2026-06-30', enrollment_deadline) AS _left FROM sites_pub),
gs_q AS (SELECT *, CASE WHEN _elapsed > 0 THEN enrollment_actual::DOUBLE / _elapsed::DOUBLE ELSE 0.0 END AS _pace,
             greatest(_left, 0) AS _rem FROM gs_p),
gs_r AS (SELECT *, enrollment_actual::DOUBLE + _pace * _rem::DOUBLE AS _proj, enrollment_actual >= enrollment_target AS _complete FROM gs_q),
gs_s AS (SELECT *,
        CASE WHEN _complete THEN 'COMPLETE' WHEN _left <= 0 THEN 'MISSED' WHEN _proj < enrollment_target THEN 'AT_RISK' ELSE 'ON_TRACK' END AS _status,
        enrollment_target IS NOT NULL AND enrollment_actual IS NOT NULL AND enrollment_start_date IS NOT NULL
          AND enrollment_deadline IS NOT NULL AND (_complete OR enrollment_target <> 0) AS _ok FROM gs_r),
gold_sites AS (
  SELECT * EXCLUDE (_elapsed, _left, _pace, _rem, _proj, _complete, _status, _ok),
    CASE WHEN _ok THEN _status END AS status,
    CASE WHEN NOT _ok THEN NULL WHEN _complete THEN 0.0 ELSE printf('%.4f', _pace)::DOUBLE END AS pace_per_day,
    CASE WHEN NOT _ok THEN NULL WHEN _complete THEN enrollment_actual::DOUBLE ELSE printf('%.2f', _proj)::DOUBLE END AS projected_final,
    CASE WHEN NOT _ok THEN NULL WHEN _complete THEN 0 ELSE _rem END::INTEGER AS days_remaining,
    CASE WHEN NOT _ok THEN NULL WHEN _status IN ('AT_RISK', 'MISSED')
         THEN printf('%.4f', least(greatest((enrollment_target - _proj) / enrollment_target::DOUBLE, 0.0), 1.0))::DOUBLE
         ELSE 0.0 END AS risk_score
  FROM gs_s),
pred AS (
  SELECT 'shipment' AS entity, shipment_id AS record_id, bool_or(coalesce(is_breach, false)) AS p FROM gold_cc GROUP BY 2
  UNION ALL SELECT 'dosing_event', event_id, bool_or(coalesce(is_deviation, false)) FROM gold_dose GROUP BY 2
  UNION ALL SELECT 'site', site_id, bool_or(coalesce(status IN ('AT_RISK', 'MISSED'), false)) FROM gold_sites GROUP BY 2),
c AS (SELECT p.entity, count(*) AS scored, count(*) FILTER (WHERE p AND anomaly) AS tp, count(*) FILTER (WHERE p AND NOT anomaly) AS fp,
         count(*) FILTER (WHERE NOT p AND anomaly) AS fn, count(*) FILTER (WHERE NOT p AND NOT anomaly) AS tn
  FROM pred p JOIN ground_truth g ON p.entity = g.entity AND p.record_id = g.record_id GROUP BY p.entity)
SELECT entity, scored, tp, fp, fn, tn,
  CASE WHEN tp + fn <> 0 THEN tp::DOUBLE / (tp + fn) END AS recall, CASE WHEN tp + fp <> 0 THEN tp::DOUBLE / (tp + fp) END AS precision FROM c
