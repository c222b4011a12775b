-- All extra-charge types by type id per rate-owning location, week ending 2017-11-04.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
wk AS (SELECT dispatch_id FROM cur WHERE date_key BETWEEN '20171029' AND '20171104'),
ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges),
st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops),
counted AS (
    SELECT c.* FROM ch c WHERE c.dispatch_id IN (SELECT dispatch_id FROM wk)
    UNION
    SELECT c.* FROM ch c JOIN st s ON s.stop_id = c.stop_id
    WHERE s.dispatch_id IN (SELECT dispatch_id FROM wk)
)
SELECT min(b.location) AS location,
    CAST(sum(client_rate) FILTER (WHERE charge_type_id = 50) AS DECIMAL(29,4)) AS custom_quote,
    CAST(sum(client_rate) FILTER (WHERE charge_type_id = 51) AS DECIMAL(29,4)) AS off_day_loading,
    CAST(sum(client_rate) FILTER (WHERE charge_type_id = 52) AS DECIMAL(29,4)) AS fuel_surcharge,
    CAST(sum(client_rate) FILTER (WHERE charge_type_id = 53) AS DECIMAL(29,4)) AS dock_delay_30,
    CAST(sum(client_rate) FILTER (WHERE charge_type_id = 54) AS DECIMAL(29,4)) AS dock_delay_60,
    CAST(sum(client_rate) FILTER (WHERE charge_type_id = 62) AS DECIMAL(29,4)) AS stair_carry,
    CAST(sum(client_rate) FILTER (WHERE charge_type_id = 63) AS DECIMAL(29,4)) AS stops_over_3000
FROM counted c JOIN branches b ON b.branch_id = c.rate_branch_id
GROUP BY lower(rtrim(b.location))
