-- Well-formed extra charges once each, with the canonical charge type name.
WITH types(id, lvl, name) AS (
    VALUES (50, 'DISPATCH', 'Custom Quote'), (51, 'DISPATCH', 'Off Day Loading'),
           (52, 'DISPATCH', 'Fuel Surcharge'), (53, 'DISPATCH', 'Transfer/Dock Delay 30 Min'),
           (54, 'DISPATCH', 'Transfer/Dock Delay 1 Hour'), (62, 'STOP', 'Stair Carry'),
           (63, 'STOP', 'Stops Over $3000')
)
SELECT DISTINCT c.charge_id, c.charge_level, c.dispatch_id, c.stop_id, c.rate_id,
       c.charge_type_id, t.name AS charge_type, c.rate_branch_id, c.client_rate
FROM accessorial_charges c
JOIN types t ON t.id = c.charge_type_id AND t.lvl = c.charge_level
WHERE ((c.charge_level = 'DISPATCH' AND c.dispatch_id IS NOT NULL AND c.stop_id IS NULL)
       OR (c.charge_level = 'STOP' AND c.stop_id IS NOT NULL AND c.dispatch_id IS NULL))
  AND lower(rtrim(c.charge_type)) = lower(t.name)
  AND c.rate_branch_id IS NOT NULL AND c.client_rate IS NOT NULL
