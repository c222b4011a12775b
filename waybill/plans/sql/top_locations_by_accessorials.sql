-- Each week's five rate-owning locations with the largest extra-charge totals.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
), dw AS (SELECT *, strftime((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) + CAST(6 - dayofweek((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END)) AS INTEGER), '%Y%m%d') AS week_end FROM cur WHERE (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) IS NOT NULL), ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges), st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops), own AS (
    SELECT c.*, CASE WHEN c.dispatch_id IS NOT NULL THEN c.dispatch_id ELSE s.dispatch_id END AS owner
    FROM ch c LEFT JOIN st s ON s.stop_id = c.stop_id
),
pl AS (
    SELECT lower(rtrim(b.location)) AS k, d.week_end, min(b.location) AS location,
           CAST(sum(o.client_rate) AS DECIMAL(29,4)) AS amount
    FROM own o JOIN dw d ON d.dispatch_id = o.owner
    JOIN branches b ON b.branch_id = o.rate_branch_id
    GROUP BY 1, 2
),
r AS (
    SELECT week_end,
           CAST(row_number() OVER (PARTITION BY week_end
                                   ORDER BY amount DESC NULLS LAST, location ASC NULLS FIRST)
                AS INTEGER) AS rank,
           location, amount
    FROM pl
)
SELECT * FROM r WHERE rank <= 5
