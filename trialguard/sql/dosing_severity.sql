-- Offset grade per distinct dosing row, window 3 days, flag ignored.
WITH src AS (SELECT DISTINCT * FROM dosing_events),
d AS (SELECT *, abs(datediff('day', scheduled_date, actual_date))::DOUBLE AS a FROM src)
SELECT event_id, landed_at, a AS abs_delta_days,
  CASE WHEN a IS NULL THEN NULL WHEN a <= 3 THEN 'none' WHEN a >= 9 THEN 'critical'
       WHEN a >= 6 THEN 'high' ELSE 'medium' END AS date_severity
FROM d
