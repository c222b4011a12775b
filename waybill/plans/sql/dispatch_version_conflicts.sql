-- Dispatches with two or more distinct versions and the change of their billed total.
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at) AS up,
              row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) AS down,
              count(*) OVER (PARTITION BY dispatch_id) AS n
    FROM (SELECT DISTINCT * FROM dispatches)
)
SELECT f.dispatch_id, f.n AS n_versions, f.updated_at AS first_updated_at,
       l.updated_at AS last_updated_at, f.client_total AS first_total, l.client_total AS last_total,
       CAST(l.client_total - f.client_total AS DECIMAL(20,4)) AS delta
FROM v f JOIN v l ON l.dispatch_id = f.dispatch_id AND l.down = 1
WHERE f.up = 1 AND f.n >= 2
