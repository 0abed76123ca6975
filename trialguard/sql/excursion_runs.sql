-- Excursion runs of each distinct usable shipments row, numbered in time order.
WITH src AS (SELECT DISTINCT * FROM shipments),
rows_ AS (SELECT row_number() OVER () AS rid, * FROM src),
usable AS (
  SELECT rid, shipment_id, landed_at, required_temp_range[1] AS lo, required_temp_range[2] AS hi, temperature_log
  FROM rows_
  WHERE temperature_log IS NOT NULL AND required_temp_range[1] IS NOT NULL AND required_temp_range[2] IS NOT NULL),
raw AS (SELECT rid, shipment_id, landed_at, lo, hi, unnest(temperature_log) AS r,
               generate_subscripts(temperature_log, 1) AS pos FROM usable),
kept AS (
  SELECT rid, shipment_id, landed_at, pos, r.timestamp AS ts,
         (NOT isnan(r.temp_c)) AND (r.temp_c < lo OR r.temp_c > hi) AS out_,
         CASE WHEN isnan(r.temp_c) THEN 0.0 WHEN r.temp_c < lo THEN lo - r.temp_c
              WHEN r.temp_c > hi THEN r.temp_c - hi ELSE 0.0 END AS exc
  FROM raw WHERE r IS NOT NULL AND r.timestamp IS NOT NULL AND r.temp_c IS NOT NULL),
seqd AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY ts, pos) AS seq FROM kept),
isl AS (SELECT *, seq - row_number() OVER (PARTITION BY rid ORDER BY ts, pos) AS grp FROM seqd WHERE out_),
runs AS (
  SELECT rid, any_value(shipment_id) AS shipment_id, any_value(landed_at) AS landed_at, min(seq) AS first_seq,
         min(ts) AS run_start, max(ts) AS run_end, count(*)::INTEGER AS readings,
         (epoch_us(max(ts)) - epoch_us(min(ts)))::DOUBLE / 1000000.0::DOUBLE / 60.0::DOUBLE AS duration_minutes,
         max(exc) AS peak_excursion
  FROM isl GROUP BY rid, grp)
SELECT shipment_id, landed_at, row_number() OVER (PARTITION BY rid ORDER BY first_seq)::INTEGER AS run_no,
       run_start, run_end, readings, duration_minutes, peak_excursion
FROM runs
