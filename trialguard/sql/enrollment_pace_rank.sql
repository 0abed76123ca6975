-- Sites ranked by pace within their trial.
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
ls AS (SELECT * FROM gold_sites QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY landed_at DESC, batch_id DESC) = 1)
SELECT trial_id, site_id, pace_per_day, status,
  rank() OVER (PARTITION BY trial_id ORDER BY pace_per_day ASC)::INTEGER AS pace_rank, count(*) OVER (PARTITION BY trial_id) AS trial_sites
FROM ls WHERE status IS NOT NULL AND status <> 'COMPLETE'
