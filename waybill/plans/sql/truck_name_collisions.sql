-- Truck names used by two or more truck rows, with current dispatches using the name.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
n AS (
    SELECT lower(rtrim(truck_name)) AS k, min(truck_name) AS truck_name, count(*) AS n_trucks,
           count(DISTINCT instance_id) AS n_instances, count(DISTINCT branch_id) AS n_branches
    FROM trucks GROUP BY 1 HAVING count(*) >= 2
),
u AS (SELECT lower(rtrim(service_unit_name)) AS k, count(*) AS n FROM cur GROUP BY 1)
SELECT n.truck_name, n.n_trucks, n.n_instances, n.n_branches, coalesce(u.n, 0) AS n_dispatches
FROM n LEFT JOIN u ON u.k = n.k
