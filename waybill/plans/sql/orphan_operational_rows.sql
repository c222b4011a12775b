-- Stops and charges pointing at dispatches or stops not on file.
SELECT 'stop' AS kind, stop_id AS row_id, dispatch_id AS ref_id FROM dispatch_stops
WHERE dispatch_id NOT IN (SELECT dispatch_id FROM dispatches)
UNION
SELECT 'dispatch_charge', charge_id, dispatch_id FROM accessorial_charges
WHERE dispatch_id IS NOT NULL AND dispatch_id NOT IN (SELECT dispatch_id FROM dispatches)
UNION
SELECT 'stop_charge', charge_id, stop_id FROM accessorial_charges
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM dispatch_stops)
