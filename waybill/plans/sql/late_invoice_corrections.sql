-- Invoice amounts per week of 2017, location and item that differ between the dispatches known
-- today and those known when the week was invoiced, eight days after its end.
WITH weeks AS (
    SELECT strftime(CAST(d AS DATE), '%Y%m%d') AS we, strftime(CAST(d AS DATE) - 6, '%Y%m%d') AS ws
    FROM generate_series(TIMESTAMP '2017-01-07', TIMESTAMP '2017-12-30', INTERVAL 7 DAY) g(d)
),
known AS (
    SELECT d.*, w.we AS billing_week FROM dispatches d
    JOIN weeks w ON d.updated_at < strptime(w.we, '%Y%m%d') + INTERVAL 8 DAY
    QUALIFY row_number() OVER (PARTITION BY w.we, dispatch_id ORDER BY updated_at DESC) = 1
),
cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
wd AS (
    SELECT d.*, w.we || ' current' AS we FROM cur d JOIN weeks w ON d.date_key BETWEEN w.ws AND w.we
    UNION ALL
    SELECT d.* EXCLUDE (billing_week), w.we || ' billed'
    FROM known d JOIN weeks w ON d.billing_week = w.we AND d.date_key BETWEEN w.ws AND w.we
),
ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges),
st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops),
sub AS (
    SELECT d.we, lower(rtrim(b.location)) AS k, min(b.location) AS location,
           sum(d.client_total) AS subtotal, count(d.dispatch_id) AS n, sum(d.client_guarantee) AS g
    FROM wd d
    JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    JOIN branches b ON b.branch_id = tr.branch_id
    WHERE d.instance_id = 11
    GROUP BY 1, 2
),
acc AS (
    SELECT d.we, lower(rtrim(b.location)) AS k, lower(rtrim(c.charge_type)) AS nm,
           sum(c.client_rate) AS amount
    FROM ch c
    JOIN wd d ON d.dispatch_id = c.dispatch_id
    JOIN branches b ON b.branch_id = c.rate_branch_id
    WHERE c.dispatch_id IS NOT NULL AND d.instance_id = 11
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT d.we, lower(rtrim(b.location)), lower(rtrim(c.charge_type)), sum(c.client_rate)
    FROM ch c
    JOIN st s ON s.stop_id = c.stop_id
    JOIN wd d ON d.dispatch_id = s.dispatch_id
    JOIN branches b ON b.branch_id = c.rate_branch_id
    WHERE c.stop_id IS NOT NULL AND c.charge_type_id = 63 AND b.division_id = 5
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT we, k, 'guarantees', g FROM sub
),
piv AS (
    SELECT we, k,
        sum(amount) FILTER (WHERE nm = 'custom quote') AS custom_quote,
        sum(amount) FILTER (WHERE nm = 'off day loading') AS off_day_loading,
        sum(amount) FILTER (WHERE nm = 'transfer/dock delay 1 hour') AS dock_1h,
        sum(amount) FILTER (WHERE nm = 'stops over $3000') AS stops_3000,
        sum(amount) FILTER (WHERE nm = 'guarantees') AS guarantees
    FROM acc WHERE k IS NOT NULL GROUP BY we, k
),
items AS (
    SELECT s.we, s.k, s.location, 'Delivery_Subtotal' AS item, s.subtotal AS amount FROM sub s
    UNION ALL
    SELECT s.we, s.k, s.location, i.item, i.amount
    FROM sub s JOIN piv p ON p.we = s.we AND p.k = s.k,
    LATERAL (VALUES ('Custom_Quote', p.custom_quote), ('Off_Day_Loading', p.off_day_loading),
                    ('Transfer_Dock_Delay_1_Hour', p.dock_1h), ('Stops_Over_3000', p.stops_3000),
                    ('Guarantees', p.guarantees)) AS i(item, amount)
),
both_readings AS (
    SELECT we[1:8] AS week_end, k, item, min(location) AS location,
           coalesce(sum(amount) FILTER (WHERE we LIKE '% billed'), 0) AS billed,
           coalesce(sum(amount) FILTER (WHERE we LIKE '% current'), 0) AS current
    FROM items GROUP BY 1, 2, 3
)
SELECT week_end, location, item, CAST(billed AS DECIMAL(29,4)) AS billed,
       CAST(current AS DECIMAL(29,4)) AS current, CAST(current - billed AS DECIMAL(29,4)) AS change
FROM both_readings WHERE billed <> current
