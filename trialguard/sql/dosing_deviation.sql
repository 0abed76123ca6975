-- Dosing-window verdict per distinct dosing row, window 3 days.
WITH src AS (SELECT DISTINCT * FROM dosing_events),
d AS (SELECT *, datediff('day', scheduled_date, actual_date)::DOUBLE AS delta,
             abs(datediff('day', scheduled_date, actual_date)) > 3 AS date_sig,
             coalesce(protocol_deviation_flag, false) AS flag_t FROM src)
SELECT event_id, landed_at,
  CASE WHEN delta IS NULL THEN NULL ELSE date_sig OR protocol_deviation_flag END AS is_deviation,
  delta AS delta_days,
  CASE WHEN delta IS NULL THEN NULL
       WHEN date_sig AND abs(delta) >= 9 THEN 'critical'
       WHEN date_sig AND abs(delta) >= 6 THEN 'high'
       WHEN date_sig THEN 'medium'
       WHEN flag_t THEN 'medium' ELSE 'none' END AS severity,
  CASE WHEN delta IS NULL THEN NULL
       WHEN date_sig AND flag_t THEN 'both' WHEN date_sig THEN 'date_window'
       WHEN flag_t THEN 'flag' ELSE 'none' END AS source
FROM d
