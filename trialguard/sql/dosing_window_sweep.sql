-- Deviations per allowed window.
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
w AS (SELECT unnest([1, 2, 3, 5, 7, 14]) AS wd),
j AS (
  SELECT wd, abs(datediff('day', scheduled_date, actual_date)) AS a, coalesce(protocol_deviation_flag, false) AS f,
         protocol_deviation_flag AS flag FROM dosing_events_pub, w)
SELECT wd::INTEGER AS window_days,
  count(*) FILTER (WHERE coalesce((a > wd) OR flag, false)) AS deviations,
  count(*) FILTER (WHERE a > wd AND NOT f) AS date_window, count(*) FILTER (WHERE NOT (a > wd) AND f) AS flag_only,
  count(*) FILTER (WHERE a > wd AND f) AS both, count(*) FILTER (WHERE a > wd AND a >= 3 * wd) AS critical
FROM j GROUP BY wd
