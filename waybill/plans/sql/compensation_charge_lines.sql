-- Five labelled lines per current compensation row of the week ending 2017-11-04.
WITH comp AS (
    SELECT * FROM driver_compensation
    QUALIFY row_number() OVER (PARTITION BY business_uid, week_end ORDER BY issued_at DESC) = 1
),
cl AS (
    SELECT c.business_uid, b.business_code, 'Debt Payback' AS kind, c.payback_amount AS price
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171104'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Vehicle Security Deposit', c.vehicle_deposit
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171104'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Contractor Performance Bond', c.bond_deposit
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171104'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Admin Fee', c.admin_fee
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171104'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Vehicle Expense', c.truck_amount
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171104'
)
SELECT * FROM cl
