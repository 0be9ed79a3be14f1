-- uses: union_trips
SELECT vendor_id, coalesce(any_value(name), 'Unknown Vendor') AS vendor_name
FROM union_trips
LEFT JOIN (VALUES (1, 'Creative Mobile Technologies'), (2, 'Verifone Inc.')) AS known (id, name) ON id = vendor_id
GROUP BY vendor_id
