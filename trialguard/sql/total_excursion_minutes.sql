-- Time in all excursion runs per distinct usable shipments row.
WITH src AS (SELECT DISTINCT * FROM shipments),
rows_ AS (SELECT row_number() OVER () AS rid, * FROM src),
usable AS (
  SELECT rid, shipment_id, landed_at, required_temp_range[1] AS lo, required_temp_range[2] AS hi, temperature_log
  FROM rows_
  WHERE temperature_log IS NOT NULL AND required_temp_range[1] IS NOT NULL AND required_temp_range[2] IS NOT NULL),
raw AS (SELECT rid, lo, hi, unnest(temperature_log) AS r, generate_subscripts(temperature_log, 1) AS pos FROM usable),
kept AS (
  SELECT rid, pos, r.timestamp AS ts, (NOT isnan(r.temp_c)) AND (r.temp_c < lo OR r.temp_c > hi) AS out_
  FROM raw WHERE r IS NOT NULL AND r.timestamp IS NOT NULL AND r.temp_c IS NOT NULL),
seqd AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY ts, pos) AS seq FROM kept),
isl AS (SELECT *, seq - row_number() OVER (PARTITION BY rid ORDER BY ts, pos) AS grp FROM seqd WHERE out_),
runs AS (
  SELECT rid, count(*) AS readings,
         (epoch_us(max(ts)) - epoch_us(min(ts)))::DOUBLE / 1000000.0::DOUBLE / 60.0::DOUBLE AS dur
  FROM isl GROUP BY rid, grp),
per AS (SELECT rid, count(*) AS runs, sum(readings) AS out_readings, sum(dur) AS total, max(dur) AS longest
        FROM runs GROUP BY rid)
SELECT u.shipment_id, u.landed_at, coalesce(p.runs, 0)::INTEGER AS runs,
       coalesce(p.out_readings, 0)::INTEGER AS out_of_range_readings,
       coalesce(p.total, 0.0) AS total_run_minutes, coalesce(p.longest, 0.0) AS longest_run_minutes
FROM usable u LEFT JOIN per p ON u.rid = p.rid
