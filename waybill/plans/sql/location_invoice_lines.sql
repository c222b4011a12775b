-- The dispatches, guarantees and extra charges behind every location invoice of 2017.
WITH weeks AS (
    SELECT strftime(CAST(d AS DATE), '%Y%m%d') AS we, strftime(CAST(d AS DATE) - 6, '%Y%m%d') AS ws
    FROM generate_series(TIMESTAMP '2017-01-07', TIMESTAMP '2017-12-30', INTERVAL 7 DAY) g(d)
),
cur AS (
    SELECT d.*, w.we FROM (
        SELECT * FROM dispatches
        QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1) d
    JOIN weeks w ON d.date_key BETWEEN w.ws AND w.we
),
ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges),
st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops),
trips AS (
    SELECT d.we, lower(rtrim(b.location)) AS k, b.location, d.dispatch_id, tr.truck_name,
           tr.instance_id, d.client_total, d.client_guarantee
    FROM cur d
    JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    JOIN branches b ON b.branch_id = tr.branch_id
    WHERE d.instance_id = 11
),
shown AS (SELECT we, k, min(location) AS location FROM trips GROUP BY we, k),
columns(label, item) AS (VALUES
    ('custom quote', 'Custom_Quote'), ('off day loading', 'Off_Day_Loading'),
    ('transfer/dock delay 1 hour', 'Transfer_Dock_Delay_1_Hour'),
    ('stops over $3000', 'Stops_Over_3000'), ('guarantees', 'Guarantees')
),
charges AS (
    SELECT d.we, c.rate_branch_id, c.charge_type, d.dispatch_id, 'DISPATCH' AS level, c.charge_id,
           c.client_rate
    FROM ch c JOIN cur d ON d.dispatch_id = c.dispatch_id WHERE d.instance_id = 11
    UNION ALL
    SELECT d.we, c.rate_branch_id, c.charge_type, d.dispatch_id, 'STOP', c.charge_id, c.client_rate
    FROM ch c JOIN st s ON s.stop_id = c.stop_id JOIN cur d ON d.dispatch_id = s.dispatch_id
    JOIN branches b ON b.branch_id = c.rate_branch_id
    WHERE c.charge_type_id = 63 AND b.division_id = 5
),
lines AS (
    SELECT we, k, 'Delivery_Subtotal' AS item, dispatch_id, truck_name, instance_id,
           NULL AS level, NULL AS charge_id, client_total AS amount
    FROM trips
    UNION ALL
    SELECT we, k, 'Guarantees', dispatch_id, truck_name, instance_id, NULL, NULL, client_guarantee
    FROM trips WHERE client_guarantee IS NOT NULL AND k IS NOT NULL
    UNION ALL
    SELECT c.we, lower(rtrim(b.location)), n.item, c.dispatch_id, NULL, NULL, c.level, c.charge_id,
           c.client_rate
    FROM charges c JOIN branches b ON b.branch_id = c.rate_branch_id
    JOIN columns n ON n.label = lower(rtrim(c.charge_type))
    WHERE c.client_rate IS NOT NULL AND b.location IS NOT NULL
)
SELECT l.we AS week_end, s.location AS Location, l.item, l.dispatch_id, l.truck_name, l.instance_id,
       l.level, l.charge_id, CAST(l.amount AS DECIMAL(19,4)) AS amount
FROM lines l JOIN shown s ON s.we = l.we AND s.k IS NOT DISTINCT FROM l.k
