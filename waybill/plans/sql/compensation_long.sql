-- Every current compensation row as one row per amount kind.
WITH comp AS (
    SELECT * FROM driver_compensation
    QUALIFY row_number() OVER (PARTITION BY business_uid, week_end ORDER BY issued_at DESC) = 1
)
SELECT business_uid, week_end, 'payback_amount' AS kind, payback_amount AS amount FROM comp
UNION ALL SELECT business_uid, week_end, 'vehicle_deposit', vehicle_deposit FROM comp
UNION ALL SELECT business_uid, week_end, 'bond_deposit', bond_deposit FROM comp
UNION ALL SELECT business_uid, week_end, 'admin_fee', admin_fee FROM comp
UNION ALL SELECT business_uid, week_end, 'truck_amount', truck_amount FROM comp
