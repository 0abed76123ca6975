-- The empty published shipments table.
SELECT * FROM shipments WHERE false
