-- Running vehicle and bond deposit totals per contractor by week.
WITH comp AS (
    SELECT * FROM driver_compensation
    QUALIFY row_number() OVER (PARTITION BY business_uid, week_end ORDER BY issued_at DESC) = 1
)
SELECT business_uid, week_end,
       CAST(coalesce(sum(vehicle_deposit) OVER w, 0) AS DECIMAL(29,4)) AS vehicle_deposit_total,
       CAST(coalesce(sum(bond_deposit) OVER w, 0) AS DECIMAL(29,4)) AS bond_deposit_total
FROM comp
WINDOW w AS (PARTITION BY business_uid ORDER BY week_end
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
