-- Off-list warehouse and carrier spellings.
SELECT feature, value, count(*) AS n,
       CASE feature WHEN 'warehouse' THEN replace(upper(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), ' ', '_') IN ('NEW_YORK', 'LOS_ANGELES', 'SAN_JOSE', 'DALLAS', 'MIAMI')
                    ELSE replace(upper(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), ' ', '_') IN ('UPS', 'FEDEX', 'USPS', 'DHL') END AS canonical_match
FROM (
  SELECT 'warehouse' AS feature, warehouse AS value FROM shipment_events
  WHERE warehouse IS NOT NULL AND warehouse NOT IN ('NEW_YORK', 'LOS_ANGELES', 'SAN_JOSE', 'DALLAS', 'MIAMI')
  UNION ALL
  SELECT 'carrier', carrier FROM shipment_events
  WHERE carrier IS NOT NULL AND carrier NOT IN ('UPS', 'FEDEX', 'USPS', 'DHL')
) GROUP BY feature, value
