-- Carrier values outside the approved vocabulary.
SELECT carrier, count(*) AS rows FROM shipments
WHERE carrier IS NOT NULL AND carrier NOT IN ('Northwind Cold Freight', 'Bluepine Logistics', 'Arcturus Medtrans',
                                              'Halcyon Courier', 'Tundra Express Care', 'Quillon Cryo Services')
GROUP BY carrier
