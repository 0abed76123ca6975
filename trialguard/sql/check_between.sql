-- Site rows breaking a lower bound on enrollment counts.
SELECT site_id, batch_id, enrollment_actual, enrollment_target,
       coalesce(enrollment_actual < 0, false) AS actual_fails,
       coalesce(enrollment_target < 1, false) AS target_fails
FROM sites WHERE coalesce(enrollment_actual < 0, false) OR coalesce(enrollment_target < 1, false)
