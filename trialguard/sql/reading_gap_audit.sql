-- Logger coverage per distinct shipments row with a log.
WITH src AS (SELECT DISTINCT * FROM shipments),
rows_ AS (SELECT row_number() OVER () AS rid, * FROM src WHERE temperature_log IS NOT NULL),
raw AS (SELECT rid, unnest(temperature_log).timestamp AS ts FROM rows_),
stamps AS (SELECT rid, ts FROM raw WHERE ts IS NOT NULL),
ordered AS (SELECT rid, ts, lag(ts) OVER (PARTITION BY rid ORDER BY ts) AS prev FROM stamps),
per AS (
  SELECT rid, count(*) AS n_ts, count(DISTINCT ts) AS n_distinct,
         max((epoch_us(ts) - epoch_us(prev))::DOUBLE / 1000000.0::DOUBLE / 60.0::DOUBLE) AS max_gap
  FROM ordered GROUP BY rid),
outside AS (
  SELECT s.rid, count(*) FILTER (WHERE s.ts < r.ship_timestamp OR s.ts > r.actual_arrival) AS n_out
  FROM stamps s JOIN rows_ r ON s.rid = r.rid
  WHERE r.ship_timestamp IS NOT NULL AND r.actual_arrival IS NOT NULL GROUP BY s.rid)
SELECT r.shipment_id, r.landed_at, len(r.temperature_log)::INTEGER AS readings,
       CASE WHEN coalesce(p.n_ts, 0) >= 2 THEN p.max_gap END AS max_gap_minutes,
       coalesce(p.n_ts - p.n_distinct, 0)::INTEGER AS repeated_instants,
       coalesce(o.n_out, 0)::INTEGER AS outside_transit
FROM rows_ r LEFT JOIN per p ON r.rid = p.rid LEFT JOIN outside o ON r.rid = o.rid
