-- Weekly location invoice for the week ending 2017-11-04 (instance 11, division 5, stop type 63).
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges),
st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops),
sub AS (
    SELECT lower(rtrim(b.location)) AS k, min(b.location) AS location,
           sum(d.client_total) AS subtotal, count(d.dispatch_id) AS n,
           sum(d.client_guarantee) AS g
    FROM cur d
    JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    JOIN branches b ON b.branch_id = tr.branch_id
    WHERE d.instance_id = 11 AND d.date_key BETWEEN '20171029' AND '20171104'
    GROUP BY 1
),
acc AS (
    SELECT lower(rtrim(b.location)) AS k, lower(rtrim(c.charge_type)) AS nm, sum(c.client_rate) AS amount
    FROM ch c
    JOIN cur d ON d.dispatch_id = c.dispatch_id
    JOIN branches b ON b.branch_id = c.rate_branch_id
    WHERE c.dispatch_id IS NOT NULL AND d.instance_id = 11
      AND d.date_key BETWEEN '20171029' AND '20171104'
    GROUP BY 1, 2
    UNION ALL
    SELECT lower(rtrim(b.location)), lower(rtrim(c.charge_type)), sum(c.client_rate)
    FROM ch c
    JOIN st s ON s.stop_id = c.stop_id
    JOIN cur d ON d.dispatch_id = s.dispatch_id
    JOIN branches b ON b.branch_id = c.rate_branch_id
    WHERE c.stop_id IS NOT NULL AND c.charge_type_id = 63 AND b.division_id = 5
      AND d.date_key BETWEEN '20171029' AND '20171104'
    GROUP BY 1, 2
    UNION ALL
    SELECT k, 'guarantees', g FROM sub
),
piv AS (
    SELECT k,
        sum(amount) FILTER (WHERE nm = 'custom quote') AS custom_quote,
        sum(amount) FILTER (WHERE nm = 'off day loading') AS off_day_loading,
        sum(amount) FILTER (WHERE nm = 'transfer/dock delay 1 hour') AS dock_1h,
        sum(amount) FILTER (WHERE nm = 'stops over $3000') AS stops_3000,
        sum(amount) FILTER (WHERE nm = 'guarantees') AS guarantees
    FROM acc WHERE k IS NOT NULL GROUP BY k
)
SELECT s.location AS Location,
       CAST(s.subtotal AS DECIMAL(29,4)) AS Delivery_Subtotal,
       s.n AS Trucks,
       CAST(p.custom_quote AS DECIMAL(29,4)) AS Custom_Quote,
       CAST(p.off_day_loading AS DECIMAL(29,4)) AS Off_Day_Loading,
       CAST(p.dock_1h AS DECIMAL(29,4)) AS Transfer_Dock_Delay_1_Hour,
       CAST(p.stops_3000 AS DECIMAL(29,4)) AS Stops_Over_3000,
       CAST(p.guarantees AS DECIMAL(29,4)) AS Guarantees
FROM sub s LEFT JOIN piv p ON p.k = s.k
