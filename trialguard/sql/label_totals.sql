-- Injected labels per entity.
SELECT entity, count(*) AS records, count(*) FILTER (WHERE anomaly) AS anomalies,
  count(*) FILTER (WHERE data_defect) AS defects, count(*) FILTER (WHERE anomaly AND data_defect) AS both
FROM ground_truth GROUP BY entity
