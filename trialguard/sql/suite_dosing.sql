-- Failing rows per dosing check, the whole table as one batch.
WITH f AS (
  SELECT
    count(*) FILTER (WHERE event_id IS NULL) AS c1, count(*) FILTER (WHERE patient_id IS NULL) AS c2,
    count(*) FILTER (WHERE trial_id IS NULL) AS c3, count(*) FILTER (WHERE scheduled_date IS NULL) AS c4,
    count(*) FILTER (WHERE actual_date IS NULL) AS c5, count(*) FILTER (WHERE protocol_deviation_flag IS NULL) AS c6
  FROM dosing_events),
u AS (SELECT coalesce(sum(n), 0) AS c7 FROM (SELECT count(*) AS n FROM dosing_events WHERE event_id IS NOT NULL
                                              GROUP BY event_id HAVING count(*) > 1)),
t AS (
  SELECT 'expect_column_values_to_not_be_null(event_id)' AS check_label, c1 AS failing_rows FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(patient_id)', c2 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(trial_id)', c3 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(scheduled_date)', c4 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(actual_date)', c5 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(protocol_deviation_flag)', c6 FROM f
  UNION ALL SELECT 'expect_column_values_to_be_unique(event_id)', c7 FROM u)
SELECT check_label, failing_rows::BIGINT AS failing_rows, failing_rows = 0 AS success FROM t
