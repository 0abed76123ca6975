-- Every staged shipments row, unchanged.
SELECT * FROM shipments
