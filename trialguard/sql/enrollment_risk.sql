-- Enrollment status and shortfall score per distinct site row, as of 2026-06-30.
WITH src AS (SELECT DISTINCT * FROM sites),
p AS (SELECT *, datediff('day', enrollment_start_date, DATE '2026-06-30') AS elapsed,
             datediff('day', DATE '2026-06-30', enrollment_deadline) AS left_days FROM src),
q AS (SELECT *, CASE WHEN elapsed > 0 THEN enrollment_actual::DOUBLE / elapsed::DOUBLE ELSE 0.0 END AS pace,
             greatest(left_days, 0) AS remaining FROM p),
r AS (SELECT *, enrollment_actual::DOUBLE + pace * remaining::DOUBLE AS projected,
             enrollment_actual >= enrollment_target AS complete FROM q),
s AS (SELECT *,
        CASE WHEN complete THEN 'COMPLETE' WHEN left_days <= 0 THEN 'MISSED'
             WHEN projected < enrollment_target THEN 'AT_RISK' ELSE 'ON_TRACK' END AS status,
        enrollment_target IS NOT NULL AND enrollment_actual IS NOT NULL AND enrollment_start_date IS NOT NULL
          AND enrollment_deadline IS NOT NULL AND (complete OR enrollment_target <> 0) AS ok
      FROM r)
SELECT site_id, landed_at,
  CASE WHEN ok THEN status END AS status,
  CASE WHEN NOT ok THEN NULL WHEN complete THEN 0.0 ELSE printf('%.4f', pace)::DOUBLE END AS pace_per_day,
  CASE WHEN NOT ok THEN NULL WHEN complete THEN enrollment_actual::DOUBLE ELSE printf('%.2f', projected)::DOUBLE END AS projected_final,
  CASE WHEN NOT ok THEN NULL WHEN complete THEN 0 ELSE remaining END::INTEGER AS days_remaining,
  CASE WHEN NOT ok THEN NULL WHEN status IN ('AT_RISK', 'MISSED')
       THEN printf('%.4f', least(greatest((enrollment_target - projected) / enrollment_target::DOUBLE, 0.0), 1.0))::DOUBLE
       ELSE 0.0 END AS risk_score
FROM s
