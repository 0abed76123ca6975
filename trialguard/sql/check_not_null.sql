-- Null rows per required shipment column.
SELECT column_name, null_rows FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE shipment_id IS NULL) AS shipment_id,
                  count(*) FILTER (WHERE trial_id IS NULL) AS trial_id,
                  count(*) FILTER (WHERE origin_site IS NULL) AS origin_site,
                  count(*) FILTER (WHERE destination_site IS NULL) AS destination_site,
                  count(*) FILTER (WHERE carrier IS NULL) AS carrier,
                  count(*) FILTER (WHERE ship_timestamp IS NULL) AS ship_timestamp,
                  count(*) FILTER (WHERE expected_arrival IS NULL) AS expected_arrival,
                  count(*) FILTER (WHERE actual_arrival IS NULL) AS actual_arrival
           FROM shipments)
  ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
