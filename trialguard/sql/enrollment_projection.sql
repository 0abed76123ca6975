-- Linear enrollment projection per distinct site row, as of 2026-06-30.
WITH src AS (SELECT DISTINCT * FROM sites),
p AS (SELECT *, datediff('day', enrollment_start_date, DATE '2026-06-30') AS elapsed,
             datediff('day', DATE '2026-06-30', enrollment_deadline) AS left_days FROM src),
q AS (SELECT *, CASE WHEN elapsed > 0 THEN enrollment_actual::DOUBLE / elapsed::DOUBLE ELSE 0.0 END AS pace,
             greatest(left_days, 0) AS remaining FROM p),
r AS (SELECT *, enrollment_actual::DOUBLE + pace * remaining::DOUBLE AS projected,
             enrollment_target IS NOT NULL AND enrollment_actual IS NOT NULL
             AND enrollment_start_date IS NOT NULL AND enrollment_deadline IS NOT NULL AS ok FROM q)
SELECT site_id, landed_at,
  CASE WHEN ok THEN printf('%.4f', pace)::DOUBLE END AS pace_per_day,
  CASE WHEN ok THEN remaining::INTEGER END AS days_remaining,
  CASE WHEN ok THEN printf('%.2f', projected)::DOUBLE END AS projected_final
FROM r
