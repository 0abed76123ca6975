-- Cold-chain verdict per distinct shipments row, threshold 30 minutes.
WITH src AS (SELECT DISTINCT * FROM shipments),
rows_ AS (SELECT row_number() OVER () AS rid, * FROM src),
usable AS (
  SELECT rid, required_temp_range[1] AS lo, required_temp_range[2] AS hi, temperature_log
  FROM rows_
  WHERE temperature_log IS NOT NULL AND required_temp_range[1] IS NOT NULL AND required_temp_range[2] IS NOT NULL),
raw AS (SELECT rid, lo, hi, unnest(temperature_log) AS r, generate_subscripts(temperature_log, 1) AS pos FROM usable),
kept AS (
  SELECT rid, pos, r.timestamp AS ts, r.temp_c AS t,
         (NOT isnan(r.temp_c)) AND (r.temp_c < lo OR r.temp_c > hi) AS out_,
         CASE WHEN isnan(r.temp_c) THEN 0.0 WHEN r.temp_c < lo THEN lo - r.temp_c
              WHEN r.temp_c > hi THEN r.temp_c - hi ELSE 0.0 END AS exc
  FROM raw WHERE r IS NOT NULL AND r.timestamp IS NOT NULL AND r.temp_c IS NOT NULL),
seqd AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY ts, pos) AS seq FROM kept),
isl AS (SELECT *, seq - row_number() OVER (PARTITION BY rid ORDER BY ts, pos) AS grp FROM seqd WHERE out_),
runs AS (
  SELECT rid, grp, min(seq) AS first_seq, min(ts) AS run_start, max(ts) AS run_end, max(exc) AS peak,
         (epoch_us(max(ts)) - epoch_us(min(ts)))::DOUBLE / 1000000.0::DOUBLE / 60.0::DOUBLE AS dur
  FROM isl GROUP BY rid, grp),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY dur DESC, first_seq) AS rk
                 FROM runs WHERE dur > 0) WHERE rk = 1),
v AS (
  SELECT u.rid, coalesce(b.dur, 0.0) AS dur, coalesce(b.peak, 0.0) AS peak, b.run_start, b.run_end
  FROM usable u LEFT JOIN best b ON u.rid = b.rid)
SELECT r.shipment_id, r.landed_at,
  CASE WHEN v.rid IS NULL THEN NULL ELSE v.dur >= 30 END AS is_breach,
  CASE WHEN v.rid IS NULL THEN NULL ELSE printf('%.1f', v.dur)::DOUBLE END AS breach_duration_minutes,
  CASE WHEN v.rid IS NULL THEN NULL WHEN v.dur >= 30 THEN printf('%.2f', v.peak)::DOUBLE ELSE 0.0 END AS max_excursion_c,
  CASE WHEN v.rid IS NULL THEN NULL WHEN v.dur < 30 THEN 'none'
       WHEN v.dur >= 60 OR v.peak >= 5 THEN 'critical'
       WHEN v.dur >= 45 OR v.peak >= 3 THEN 'high' ELSE 'medium' END AS severity,
  CASE WHEN v.dur >= 30 THEN v.run_start END AS breach_start,
  CASE WHEN v.dur >= 30 THEN v.run_end END AS breach_end
FROM rows_ r LEFT JOIN v ON r.rid = v.rid
