-- Implausible-reading flag per shipments row.
SELECT shipment_id, batch_id, landed_at,
  coalesce(len(list_filter(temperature_log,
      lambda r: coalesce(isnan(r.temp_c) OR r.temp_c < -50 OR r.temp_c > 50, false))) > 0, false) AS has_implausible_reading
FROM shipments
