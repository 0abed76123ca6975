-- Kept readings of each distinct usable shipments row, ordered by (timestamp, log position).
WITH src AS (SELECT DISTINCT * FROM shipments),
rows_ AS (SELECT row_number() OVER () AS rid, * FROM src),
usable AS (
  SELECT rid, shipment_id, landed_at, required_temp_range[1] AS lo, required_temp_range[2] AS hi, temperature_log
  FROM rows_
  WHERE temperature_log IS NOT NULL AND required_temp_range[1] IS NOT NULL AND required_temp_range[2] IS NOT NULL),
raw AS (SELECT rid, shipment_id, landed_at, lo, hi, unnest(temperature_log) AS r,
               generate_subscripts(temperature_log, 1) AS pos FROM usable),
kept AS (
  SELECT rid, shipment_id, landed_at, pos, r.timestamp AS reading_ts, r.temp_c AS temp_c,
         CASE WHEN isnan(r.temp_c) THEN 0.0 WHEN r.temp_c < lo THEN lo - r.temp_c
              WHEN r.temp_c > hi THEN r.temp_c - hi ELSE 0.0 END AS excursion
  FROM raw WHERE r IS NOT NULL AND r.timestamp IS NOT NULL AND r.temp_c IS NOT NULL)
SELECT shipment_id, landed_at, pos::INTEGER AS pos, reading_ts, temp_c,
       row_number() OVER (PARTITION BY rid ORDER BY reading_ts, pos)::INTEGER AS seq, excursion
FROM kept
