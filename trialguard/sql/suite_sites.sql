-- Failing rows per site check, the whole table as one batch.
WITH f AS (
  SELECT
    count(*) FILTER (WHERE site_id IS NULL) AS c1, count(*) FILTER (WHERE trial_id IS NULL) AS c2,
    count(*) FILTER (WHERE country IS NULL) AS c3, count(*) FILTER (WHERE enrollment_deadline IS NULL) AS c4,
    count(*) FILTER (WHERE enrollment_start_date IS NULL) AS c5,
    count(*) FILTER (WHERE coalesce(enrollment_actual < 0, false)) AS c7,
    count(*) FILTER (WHERE coalesce(enrollment_target < 1, false)) AS c8,
    count(*) FILTER (WHERE coalesce(enrollment_deadline <= enrollment_start_date, false)) AS c9
  FROM sites),
u AS (SELECT coalesce(sum(n), 0) AS c6 FROM (SELECT count(*) AS n FROM sites WHERE site_id IS NOT NULL
                                              GROUP BY site_id HAVING count(*) > 1)),
t AS (
  SELECT 'expect_column_values_to_not_be_null(site_id)' AS check_label, c1 AS failing_rows FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(trial_id)', c2 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(country)', c3 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(enrollment_deadline)', c4 FROM f
  UNION ALL SELECT 'expect_column_values_to_not_be_null(enrollment_start_date)', c5 FROM f
  UNION ALL SELECT 'expect_column_values_to_be_unique(site_id)', c6 FROM u
  UNION ALL SELECT 'expect_column_values_to_be_between(enrollment_actual)', c7 FROM f
  UNION ALL SELECT 'expect_column_values_to_be_between(enrollment_target)', c8 FROM f
  UNION ALL SELECT 'expect_column_pair_values_a_to_be_greater_than_b', c9 FROM f)
SELECT check_label, failing_rows::BIGINT AS failing_rows, failing_rows = 0 AS success FROM t
