-- Published site records after gating every batch.
WITH sites_f AS (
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
sites_pub AS (SELECT * EXCLUDE (is_valid, failure_reason) FROM sites_ann WHERE is_valid)
SELECT * FROM sites_pub
