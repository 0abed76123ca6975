-- Site flag against labelled deviations per trial.
WITH r AS (SELECT DISTINCT * FROM dosing_events
  WHERE event_id IS NOT NULL AND trial_id IS NOT NULL AND protocol_deviation_flag IS NOT NULL),
j AS (SELECT r.trial_id, r.protocol_deviation_flag AS f, g.anomaly AS a FROM r JOIN ground_truth g ON g.record_id = r.event_id AND g.entity = 'dosing_event'),
c AS (SELECT trial_id, count(*) FILTER (WHERE a) AS labelled_deviations, count(*) FILTER (WHERE a AND f) AS flagged_deviations,
        count(*) FILTER (WHERE NOT a) AS labelled_normal, count(*) FILTER (WHERE NOT a AND f) AS flagged_normal FROM j GROUP BY 1)
SELECT *, CASE WHEN labelled_deviations <> 0 THEN flagged_deviations::DOUBLE / labelled_deviations END AS tpr,
  CASE WHEN labelled_normal <> 0 THEN flagged_normal::DOUBLE / labelled_normal END AS fpr FROM c
