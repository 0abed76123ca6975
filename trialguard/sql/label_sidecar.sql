-- Each record's two labels.
SELECT entity, record_id,
  CASE entity WHEN 'shipment' THEN 'cold_chain_breach' WHEN 'dosing_event' THEN 'deviation' WHEN 'site' THEN 'at_risk' END AS label, anomaly AS value
FROM ground_truth
UNION ALL SELECT entity, record_id, 'data_defect', data_defect FROM ground_truth
