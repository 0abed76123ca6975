-- Dosing verdicts of every published dosing event.
WITH dosing_events_f AS (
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
  FROM gd)
SELECT event_id, batch_id, is_deviation, delta_days, severity, source FROM gold_dose
